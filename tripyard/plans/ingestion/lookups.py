"""Load the zone and payment lookup tables from CSV files."""

from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripyard.dataset import SCHEMAS
from tripyard.operators.checks import not_null, require_checks, unique
from tripyard.operators.frames import snake_case_columns
from tripyard.operators.ordinal import with_row_index
from tripyard.storage.table import Table

PAYMENT_CHECKS = (
    not_null("payment_type_id"),
    unique("payment_type_id"),
    not_null("payment_type_name"),
)

# Standard CSV: a quote is escaped by doubling it, and a quoted field may span lines.
_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}

_ZONE_COLUMN_MAPPING = {
    "borough": "borough",
    "zone": "zone_name",
    "service_zone": "service_zone",
}


def load_zones(csv_path: str, target: Table) -> None:
    """Replace the zones table from a file headed `LocationID,Borough,Zone,service_zone`.

    Types are inferred from the text, and the load fails unless the id comes out as an integer. The
    three names stay text even if they all look like numbers. `row_index` numbers the zones by id.
    """
    spark = target.spark
    inferred = snake_case_columns(
        spark.read.csv(csv_path, inferSchema=True, **_CSV_OPTIONS)
    )
    id_type = inferred.schema["location_id"].dataType
    if not isinstance(id_type, IntegralType) and not inferred.isEmpty():
        raise ValueError(f"the location ids in {csv_path} are {id_type.simpleString()}")

    dtypes = (
        dict(inferred.dtypes)
        | dict.fromkeys(_ZONE_COLUMN_MAPPING, "string")
        | {"location_id": "bigint"}
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
    zones = spark.read.csv(csv_path, schema, **_CSV_OPTIONS).withColumnsRenamed(
        _ZONE_COLUMN_MAPPING
    )
    other_columns = [name for name in zones.columns if name != "location_id"]
    indexed = with_row_index(zones, [F.asc("location_id")])
    target.replace(indexed.select("location_id", "row_index", *other_columns))


def load_payment_types(csv_path: str, target: Table) -> None:
    """Overwrite the payment lookup table, leaving it unchanged if the file fails validation.

    An unquoted empty field is read as null, and `""` as an empty string.
    """
    # Spark also reads a quoted empty field as null unless `nullValue` is set to a sentinel that
    # never occurs in the data.
    lookup = target.spark.read.csv(
        csv_path,
        SCHEMAS["payment_lookup"],
        nullValue="\0",
        enforceSchema=False,
        **_CSV_OPTIONS,
    )
    require_checks("payment_lookup", lookup, PAYMENT_CHECKS)
    target.replace(lookup)
