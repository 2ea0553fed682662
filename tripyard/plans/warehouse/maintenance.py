"""Trip table maintenance: delete-insert, interval refresh, truncate-and-reload and views."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_fleet_trips, read_input
from tripyard.fleets import GREEN, YELLOW, source_file_matches_pickup_month
from tripyard.functions.money import money_sum
from tripyard.functions.numbers import finite_or_null
from tripyard.functions.times import calendar_date
from tripyard.periods import Interval
from tripyard.storage.strategies import delete_insert, refresh_interval, truncate_reload
from tripyard.storage.table import Layout, create_scratch_table
from tripyard.storage.views import save_view

logger = logging.getLogger(__name__)

LOAD_TABLE_SCHEMA = """
    source_file string, vendor_id bigint, pickup_datetime timestamp_ntz,
    dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double,
    pu_location_id bigint, do_location_id bigint, payment_type bigint, fare_amount double,
    total_amount double"""

# Matches `money_sum`: sums finite fares in cents, with floating-point error rounded off.
DAILY_FARES_VIEW = """
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, count(*) AS total_trips,
        round(sum(rint(fare_amount * 104857600) / 1048576)
            FILTER (WHERE abs(fare_amount) < double('inf'))) / 100 AS total_fare_amount
    FROM {table}
    GROUP BY ALL"""

_CLEANED_WINDOW = Interval.of("2025-03-10 12:00:00", "2025-06-20 12:00:00")
_WITHDRAWN_WINDOW = Interval.of("2025-09-01", "2025-10-01")


def trip_delete_insert(
    spark: SparkSession,
    data_dir: str,
    first_new_file: str = "yellow_tripdata_2025-10.parquet",
) -> DataFrame:
    """Load new yellow trip files with a delete-insert on pickup time and return the updated table.

    Suitable for sources that resend all rows for a timestamp whenever they resend any of them.
    """
    trips = read_input(spark, data_dir, "yellow_trips")
    is_new = F.col("source_file") >= first_new_file
    target = create_scratch_table(spark, "yellow-trips", Layout(YELLOW.pickup, "month"))
    target.replace(
        trips.filter(~is_new), clustered=source_file_matches_pickup_month(YELLOW.pickup)
    )
    delete_insert(target, trips.filter(is_new), YELLOW.pickup)
    return target.read()


def time_interval_refresh(
    spark: SparkSession,
    data_dir: str,
    cleaned_window: Interval = _CLEANED_WINDOW,
    withdrawn_window: Interval = _WITHDRAWN_WINDOW,
) -> DataFrame:
    """Overwrite two time windows of the yellow trips table and return its daily totals.

    In `cleaned_window`, only trips with a positive total are kept. In `withdrawn_window`, all trips
    are deleted.
    """
    trips = read_input(spark, data_dir, "yellow_trips")
    target = create_scratch_table(spark, "yellow-trips", Layout(YELLOW.pickup, "month"))
    target.replace(trips, clustered=source_file_matches_pickup_month(YELLOW.pickup))
    paid_trips = trips.filter(
        cleaned_window.contains(YELLOW.pickup) & (finite_or_null("total_amount") > 0)
    )
    refresh_interval(target, paid_trips, YELLOW.pickup, cleaned_window)
    refresh_interval(
        target, trips.filter(F.lit(False)), YELLOW.pickup, withdrawn_window
    )
    return (
        target.read()
        .groupBy(calendar_date(YELLOW.pickup).alias("pickup_date"))
        .agg(
            F.count("*").alias("total_trips"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def staging_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload a table with yellow and then green trips, preserving its schema.

    Column order and types differ between the fleets, but downstream readers depend on a fixed
    schema.
    """
    table = create_scratch_table(spark, "load-table")
    for fleet in (YELLOW, GREEN):
        table.create_if_absent(LOAD_TABLE_SCHEMA)
        truncate_reload(table, read_fleet_trips(spark, data_dir, fleet))
    return table.read()


def live_trips_view(
    spark: SparkSession, data_dir: str, view: str = "daily_fares"
) -> DataFrame:
    """Create a daily fares view over green trips, then read it after appending yellow trips.

    Unlike the daily report, the view needs no refresh, but it is recomputed on every read.
    """
    columns = (
        "taxi_type",
        "source_file",
        "vendor_id",
        "pickup_datetime",
        "fare_amount",
    )
    table = create_scratch_table(spark, "view-source")
    table.replace(read_fleet_trips(spark, data_dir, GREEN).select(*columns))
    logger.info(
        "saved %s with %d rows", view, save_view(view, DAILY_FARES_VIEW, table).count()
    )
    table.append(read_fleet_trips(spark, data_dir, YELLOW).select(*columns))
    return spark.table(view)
