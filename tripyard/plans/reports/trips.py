"""Selecting, ordering and enriching individual trips."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_fleet_trips, row_position_hash, read_input
from tripyard.fleets import DECLARED_KEY, ROUTE_COLUMNS, ROUTE_KEY, YELLOW
from tripyard.functions.times import epoch_seconds
from tripyard.operators.dedup import deduplicate_by_key
from tripyard.operators.frames import with_finite
from tripyard.operators.ordinal import with_row_index
from tripyard.periods import Interval


def trips_on_date(
    spark: SparkSession, data_dir: str, day: str = "2025-11-15"
) -> DataFrame:
    """Count the yellow trips picked up on `day`.

    Filters on a timestamp range so that Parquet predicate pushdown skips nearly all of the table.
    """
    start = date.fromisoformat(day)
    day_filter = Interval.of(start, start + timedelta(days=1)).contains(YELLOW.pickup)
    trips = read_input(spark, data_dir, "yellow_trips").filter(day_filter)
    return trips.agg(
        F.lit(start).alias("pickup_date"), F.count("*").alias("total_trips")
    )


def longest_trips(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the longest yellow trips by duration, mostly caused by meters left running.

    Ties are broken by all other columns, so the result is deterministic.
    """
    trips = read_input(spark, data_dir, "yellow_trips")
    hours = (epoch_seconds(YELLOW.dropoff) - epoch_seconds(YELLOW.pickup)) / 3600
    sort_order = [
        F.desc_nulls_last("duration_hours"),
        *map(F.asc_nulls_last, trips.columns),
    ]
    return trips.withColumn("duration_hours", hours).orderBy(*sort_order).limit(top)


def first_trips(spark: SparkSession, data_dir: str, top: int = 1000) -> DataFrame:
    """Return the earliest yellow trips, with the five columns of a ride message.

    This is a small extract for testing consumers. It does not depend on the physical table layout.
    """
    columns = ["pickup_datetime", *ROUTE_COLUMNS, "trip_distance", "total_amount"]
    rides = read_fleet_trips(spark, data_dir, YELLOW).select(*columns)
    return rides.orderBy(*map(F.asc_nulls_last, columns)).limit(top)


def trip_row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive row index to yellow trips, ordered by file, timestamps, vendor and route.

    Trips have no source id, and downstream tools often need a row number.
    """
    columns = ["source_file", *DECLARED_KEY, *ROUTE_COLUMNS, "position"]
    raw_trips = read_input(spark, data_dir, "yellow_trips").withColumn(
        "position", row_position_hash()
    )
    trips = YELLOW.to_common(raw_trips).select(*columns)
    return with_row_index(trips, [F.asc_nulls_last(name) for name in columns]).drop(
        "position"
    )


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yellow trips with the borough, name and service zone of their pickup location.

    Trips with no matching location are kept, with null zone columns.
    """
    trips = read_input(spark, data_dir, "yellow_trips")
    zones = read_input(spark, data_dir, "taxi_zones")
    return trips.join(zones, trips.pu_location_id == zones.location_id, "left").drop(
        "location_id"
    )


def dedup_by_route_and_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips across both fleets by pickup time, dropoff time, route and fare.

    Unlike the staging key, this key treats a trip with a corrected distance as a duplicate and
    keeps both a refund and its original charge.
    """
    trips = all_trips(spark, data_dir).select(
        *ROUTE_KEY,
        "taxi_type",
        "source_file",
        "vendor_id",
        "trip_distance",
        "total_amount"
    )
    cleaned = with_finite(trips, "fare_amount", "trip_distance", "total_amount")
    return deduplicate_by_key(cleaned, ROUTE_KEY)
