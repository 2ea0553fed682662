"""Route reports: top routes, duration percentiles and fare outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_fleet_trips, read_input
from tripyard.fleets import ROUTE_COLUMNS, YELLOW
from tripyard.functions.columns import all_not_null
from tripyard.functions.money import whole_cents
from tripyard.functions.numbers import finite_or_null
from tripyard.functions.times import minutes_between, truncate_to_month
from tripyard.operators.frames import broadcast_if_small
from tripyard.operators.quantiles import interpolated_quantiles, values_at
from tripyard.storage.scratch import materialize
from tripyard.zones import with_zone

# Fares more than this many IQRs above the upper quartile are outliers (Tukey's outer fence).
_IQR_MULTIPLIER = 3


def top_routes_by_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the busiest routes per fleet and month, with zone names and share of trips.

    Ties are broken by location id, so the ranking is deterministic.
    """
    counts = (
        all_trips(spark, data_dir)
        .filter(all_not_null("pickup_datetime", *ROUTE_COLUMNS))
        .groupBy(
            "taxi_type",
            truncate_to_month("pickup_datetime").alias("pickup_month"),
            *ROUTE_COLUMNS,
        )
        .agg(F.count("*").alias("total_trips"))
    )
    # Each window partition holds one row per route, regardless of trip volume.
    month_window = Window.partitionBy("taxi_type", "pickup_month")
    ranked = counts.withColumns(
        {
            "route_rank": F.row_number().over(
                month_window.orderBy(F.desc("total_trips"), *ROUTE_COLUMNS)
            ),
            "share": F.col("total_trips") / F.sum("total_trips").over(month_window),
        }
    ).filter(F.col("route_rank") <= top)
    zones = read_input(spark, data_dir, "taxi_zones")
    ranked = with_zone(ranked, zones, "pu_location_id", pickup_zone="zone_name")
    ranked = with_zone(ranked, zones, "do_location_id", dropoff_zone="zone_name")
    return ranked.select(
        "taxi_type",
        "pickup_month",
        "route_rank",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        "share",
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile trip duration per route, in minutes.

    These give a typical and a conservative travel time. Trips with a zero or negative duration
    are excluded.
    """
    durations = (
        all_trips(spark, data_dir)
        .filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
        .select(
            *ROUTE_COLUMNS,
            minutes_between("pickup_datetime", "dropoff_datetime").alias("minutes"),
        )
    )
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    routes = interpolated_quantiles(durations, ROUTE_COLUMNS, "minutes", quantiles)
    return routes.withColumnRenamed("value_count", "total_trips")


def route_fare_outliers(
    spark: SparkSession, data_dir: str, min_trips: int = 8
) -> DataFrame:
    """Return yellow trips whose fare is a high outlier on a route with at least `min_trips` trips.

    The threshold is based on the route's quartiles, which are robust to outliers.
    """
    fares = (
        read_fleet_trips(spark, data_dir, YELLOW)
        .filter(finite_or_null("fare_amount") > 0)
        .withColumn("cents", whole_cents("fare_amount"))
    )
    quartile_ranks = {
        "lower": lambda n: F.ceil(n / 4),
        "upper": lambda n: F.ceil(3 * n / 4),
    }
    upper_fence = F.col("upper") + _IQR_MULTIPLIER * (F.col("upper") - F.col("lower"))
    thresholds = (
        values_at(fares, ROUTE_COLUMNS, "cents", quartile_ranks)
        .filter(F.col("value_count") >= min_trips)
        .select(*ROUTE_COLUMNS, upper_fence.alias("limit"))
    )
    return (
        fares.join(
            broadcast_if_small(materialize(thresholds, "fare-limits")),
            list(ROUTE_COLUMNS),
        )
        .filter(F.col("cents") > F.col("limit"))
        .select(
            *ROUTE_COLUMNS,
            "pickup_datetime",
            "vendor_id",
            "fare_amount",
            (F.col("limit") / 100).alias("fare_limit"),
        )
    )
