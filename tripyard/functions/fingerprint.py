"""The fingerprint (hash key) that identifies a trip in the monthly loads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.columns import ColumnOrName
from tripyard.functions.numbers import finite_or_null, plain_decimal
from tripyard.functions.times import time_text


def fingerprint_fields(pickup_col: str, dropoff_col: str) -> list[Column]:
    """Return a trip's seven key fields in order as strings, with nulls as empty strings."""
    fields = [
        F.col("vendor_id").cast("string"),
        time_text(pickup_col),
        time_text(dropoff_col),
        F.col("pu_location_id").cast("string"),
        F.col("do_location_id").cast("string"),
        plain_decimal(finite_or_null("fare_amount")),
        plain_decimal(finite_or_null("trip_distance")),
    ]
    return [F.coalesce(field, F.lit("")) for field in fields]


def fingerprint(*columns: ColumnOrName, separator: str = "") -> Column:
    """Return the MD5 hex digest of the concatenated columns.

    Without a separator, locations (1, 23) and (12, 3) collide. That is the default because
    existing tables are keyed on it; new tables should use a separator.
    """
    return F.md5(F.concat_ws(separator, *columns))
