"""Staging layer: deduplicated trips enriched with the payment type description."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_fleet_trips, read_input
from tripyard.fleets import FLEETS, GREEN, STAGING_KEY
from tripyard.functions.times import timestamp_literal
from tripyard.operators.checks import QueryCheck, not_null, report_checks
from tripyard.operators.dedup import prefer_highest, prefer_lowest, deduplicate_by_key
from tripyard.operators.frames import conform_to_schema, union_by_name, with_finite
from tripyard.periods import Interval
from tripyard.storage.strategies import refresh_interval
from tripyard.storage.table import Layout, Table, create_scratch_table

HISTORY_START = "2019-01-01"
HISTORY_END = "2025-12-01"

STAGING_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "payment_type_description",
    "taxi_type",
)

_VERSION_SCHEMA = """
    pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, vendor_id bigint,
    trip_distance double, fare_amount double, payment_type bigint, taxi_type string,
    passenger_count bigint"""

STAGING_CHECKS = (
    not_null("pickup_datetime"),
    QueryCheck(
        "row_count_positive", "SELECT EXISTS (SELECT 1 FROM {table})", expected=True
    ),
)


def staging_layout(grain: str = "month") -> Layout:
    """Return a partition spec on pickup time, the column that run windows filter on."""
    return Layout("pickup_datetime", grain)


def stage_trips(trips: DataFrame, payments: DataFrame, window: Interval) -> DataFrame:
    """Build staging rows for pickups in `window`. `trips` must use the shared column names."""
    deduplicated = _deduplicate_trips(trips.filter(window.contains("pickup_datetime")))
    return _with_payment_name(
        conform_to_schema(deduplicated, _VERSION_SCHEMA), payments, "payment_type"
    )


def _deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a null vendor and deduplicate by staging key, keeping the highest fare."""
    versions = trips.filter(F.isnotnull("vendor_id")).select(
        *STAGING_KEY, "fare_amount", "payment_type", "taxi_type", "passenger_count"
    )
    return deduplicate_by_key(
        with_finite(versions, "trip_distance", "fare_amount", "passenger_count"),
        STAGING_KEY,
        prefer=[
            prefer_highest("fare_amount"),
            prefer_lowest("payment_type"),
            prefer_lowest("taxi_type"),
            prefer_lowest("passenger_count"),
        ],
    )


def _with_payment_name(
    trips: DataFrame, payments: DataFrame, join_key: str
) -> DataFrame:
    payment_names = payments.select(
        F.col("payment_type_id").alias(join_key),
        F.col("payment_type_name").alias("payment_type_description"),
    )
    return trips.join(payment_names, join_key, "left").select(*STAGING_COLUMNS)


def refresh_staging(
    trips: DataFrame,
    payments: DataFrame,
    staging: Table,
    start: str | date,
    end: str | date,
) -> list[Row]:
    """Overwrite the staging rows in a run window and return the data quality check results."""
    window = Interval.of(start, end)
    refresh_interval(
        staging, stage_trips(trips, payments, window), "pickup_datetime", window
    )
    return check_staging(staging, window)


def check_staging(staging: Table, window: Interval) -> list[Row]:
    """Run the staging data quality checks after a window is written and return the results."""
    return report_checks(
        "staging", staging.read(), STAGING_CHECKS, staging.read_during(window)
    )


def staging_trips_refresh(
    spark: SparkSession,
    data_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """Build the staging table for both fleets over a run window.

    Trips with a null vendor are dropped. Trips are deduplicated across fleets, keeping the highest
    fare so that a refund never replaces the original charge.
    """
    staging = create_scratch_table(spark, "staging", staging_layout())
    payments = read_input(spark, data_dir, "payment_lookup")
    # Cast before the union, which would otherwise coerce counts to double and round large values.
    fleet_dfs = (read_fleet_trips(spark, data_dir, fleet) for fleet in FLEETS)
    trips = union_by_name(conform_to_schema(df, _VERSION_SCHEMA) for df in fleet_dfs)
    refresh_staging(trips, payments, staging, start, end)
    return staging.read()


def green_staging_literal(
    spark: SparkSession,
    data_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """Build the staging table with the legacy rules, for reconciliation with legacy tables.

    These rules read only green trips, treat `end` as inclusive, and join the payment lookup on
    `vendor_id`, so the payment description actually reflects the vendor. New code should use
    `staging_trips_refresh`.
    """
    in_range = F.col("pickup_datetime").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    deduplicated = _deduplicate_trips(
        read_fleet_trips(spark, data_dir, GREEN).filter(in_range)
    )
    payments = read_input(spark, data_dir, "payment_lookup")
    staging = create_scratch_table(spark, "legacy-staging", staging_layout())
    staging.replace(_with_payment_name(deduplicated, payments, "vendor_id"))
    return staging.read()
