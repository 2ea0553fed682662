"""Header-based and positional schemas for each fleet's monthly CSV files."""

from tripyard.fleets import GREEN, ROUTE_COLUMNS, YELLOW, Fleet
from tripyard.functions.csv_fields import FieldType
from tripyard.sources.csv_files import CsvFormat

# The standard order of the fields in each fleet's files.
FIELD_ORDER = {
    YELLOW: """
        vendor_id tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance
        ratecode_id store_and_fwd_flag pu_location_id do_location_id payment_type fare_amount extra
        mta_tax tip_amount tolls_amount improvement_surcharge total_amount congestion_surcharge
    """.split(),
    GREEN: """
        vendor_id lpep_pickup_datetime lpep_dropoff_datetime store_and_fwd_flag ratecode_id
        pu_location_id do_location_id passenger_count trip_distance fare_amount extra mta_tax
        tip_amount tolls_amount ehail_fee improvement_surcharge total_amount payment_type trip_type
        congestion_surcharge
    """.split(),
}

_IDENTIFIERS = ("vendor_id", "ratecode_id", *ROUTE_COLUMNS)


def named_format(fleet: Fleet) -> CsvFormat:
    """Return a CSV format that matches columns by header name.

    Identifiers and counts are parsed as whole numbers, accepting values such as `3.0`.
    """
    integer_fields = (*_IDENTIFIERS, "passenger_count", "payment_type")
    return CsvFormat(
        _build_field_types(
            fleet, dict.fromkeys(integer_fields, FieldType.WHOLE_NUMBER)
        ),
        by_name=True,
    )


def positional_format(fleet: Fleet) -> CsvFormat:
    """Return a CSV format that matches columns by position.

    Identifiers remain strings, and counts are parsed as strict 32-bit integers.
    """
    integer_types = dict.fromkeys(
        ("passenger_count", "payment_type", "trip_type"), FieldType.INTEGER
    )
    return CsvFormat(
        _build_field_types(
            fleet, dict.fromkeys(_IDENTIFIERS, FieldType.TEXT) | integer_types
        )
    )


def _build_field_types(
    fleet: Fleet, overrides: dict[str, FieldType]
) -> dict[str, FieldType]:
    types = {
        fleet.pickup: FieldType.TIME,
        fleet.dropoff: FieldType.TIME,
        "store_and_fwd_flag": FieldType.TEXT,
        **overrides,
    }
    return {name: types.get(name, FieldType.DECIMAL) for name in FIELD_ORDER[fleet]}
