"""JSON encoding and strict decoding of ride messages for both fleets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.fleets import GREEN, YELLOW, Fleet
from tripyard.functions.columns import any_of, evaluate_once
from tripyard.functions.json_records import (
    ANY_OBJECT_SCHEMA,
    has_string_field,
    parse_json_as,
    build_struct_type,
)
from tripyard.functions.naming import snake_case
from tripyard.functions.times import (
    VALID_TIMESTAMP_PATTERN,
    from_epoch_millis,
    parse_time,
)

# Each fleet's message keys and their types, in serialization order.
MESSAGE_FIELDS = {
    YELLOW: {
        "PULocationID": "bigint",
        "DOLocationID": "bigint",
        "trip_distance": "double",
        "total_amount": "double",
        "tpep_pickup_datetime": "bigint",
    },
    GREEN: {
        "lpep_pickup_datetime": "string",
        "lpep_dropoff_datetime": "string",
        "PULocationID": "bigint",
        "DOLocationID": "bigint",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "tip_amount": "double",
        "total_amount": "double",
    },
}

NO_PICKUP_TIME = "no_pickup_time"

# Epoch millisecond bounds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# The format publishers use for each type. Any matching value is valid, including pickup times.
_INTEGER_PATTERN = r"(?:[1-9]\d{0,13}|0)"
_CANONICAL_VALUE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": rf"-?{_INTEGER_PATTERN}\.\d{{1,20}}",
    "string": f'"{VALID_TIMESTAMP_PATTERN}"',
}


def get_message_columns(fleet: Fleet) -> list[str]:
    """Return the snake_case column names of a fleet's message fields."""
    return [snake_case(key) for key in MESSAGE_FIELDS[fleet]]


def encode(rides: DataFrame, fleet: Fleet) -> DataFrame:
    """Serialize the columns from `get_message_columns` to a JSON `payload` with explicit nulls."""
    fields = F.struct(
        *(F.col(snake_case(key)).alias(key) for key in MESSAGE_FIELDS[fleet])
    )
    return rides.select(
        F.to_json(fields, {"ignoreNullFields": "false"}).alias("payload")
    )


def is_canonical_ride(fleet: Fleet) -> Column:
    """Return whether `payload` exactly matches the publishers' ride format; never null.

    This check costs a quarter as much as `decode`, which must validate all non-matching payloads.
    """
    field_patterns = (
        f'"{key}": ?{_CANONICAL_VALUE_PATTERNS[dtype]}'
        for key, dtype in MESSAGE_FIELDS[fleet].items()
    )
    return (
        F.col("payload")
        .rlike(rf"^\{{{', ?'.join(field_patterns)}\}}\z")
        .eqNullSafe(True)
    )


def decode(messages: DataFrame, fleet: Fleet) -> DataFrame:
    """Decode batch or streaming messages, adding their fields, `pickup_datetime` and `reason`.

    `reason` is null for a valid ride, and otherwise `empty`, `not_object`, `mistyped_field` or
    `no_pickup_time`. Missing fields are null, and unknown keys are ignored. Each message is parsed
    once; only potentially invalid ones are parsed again to classify the error.
    """
    fields = MESSAGE_FIELDS[fleet]
    payload = F.col("payload")
    ride = F.col("_parsed.value")
    matches_schema = F.col("_parsed.fits")
    parse_pickup = (
        _parse_text_pickup if fields[fleet.pickup] == "string" else _parse_epoch_pickup
    )
    pickup, has_mistyped_time = parse_pickup(ride, fleet)
    reason = (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(
            ~matches_schema & ~parse_json_as(payload, ANY_OBJECT_SCHEMA)["fits"],
            "not_object",
        )
        .when(~matches_schema | has_mistyped_time, "mistyped_field")
        .when(F.isnull("pickup_datetime"), NO_PICKUP_TIME)
    )
    return (
        messages.withColumn(
            "_parsed", evaluate_once(parse_json_as(payload, build_struct_type(fields)))
        )
        .withColumn("pickup_datetime", evaluate_once(pickup))
        .select(
            *messages.columns,
            *(ride[key].alias(snake_case(key)) for key in fields),
            "pickup_datetime",
            reason.alias("reason"),
        )
    )


def _parse_epoch_pickup(ride: Column, fleet: Fleet) -> tuple[Column, Column]:
    """Return the pickup time parsed from epoch milliseconds and an out-of-range flag."""
    millis = ride[fleet.pickup]
    is_in_range = millis.between(*_MILLIS_RANGE)
    return F.when(is_in_range, from_epoch_millis(millis)), ~is_in_range


def _parse_text_pickup(ride: Column, fleet: Fleet) -> tuple[Column, Column]:
    """Return the pickup time parsed from text and a flag for non-string pickup or dropoff times."""
    # Only a JSON string can start with a date prefix, so few payloads need to be parsed again.
    has_mistyped_time = any_of(
        F.when(~ride[key].rlike(r"^\d+-"), ~has_string_field(F.col("payload"), key))
        for key in (fleet.pickup, fleet.dropoff)
    )
    return parse_time(ride[fleet.pickup]), has_mistyped_time
