"""Approximate aggregations for metrics whose exact computation would shuffle every trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import all_trips
from tripyard.fleets import ROUTE_COLUMNS, STAGING_KEY
from tripyard.functions.columns import all_not_null
from tripyard.functions.numbers import finite_or_null
from tripyard.functions.sketches import distinct_sketch
from tripyard.functions.times import truncate_to_month
from tripyard.operators.frames import with_finite
from tripyard.storage.scratch import materialize
from tripyard.storage.strategies import upsert
from tripyard.storage.table import Table, create_scratch_table

_FARE_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 fare per fleet and month, with at most 0.1% rank error.

    Includes refunds and duplicate trips. Each quantile is an actual fare from its month.
    """
    quantiles = F.percentile_approx(
        "fare_amount", list(_FARE_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        all_trips(spark, data_dir)
        .filter(all_not_null("pickup_datetime", finite_or_null("fare_amount")))
        .groupBy(
            "taxi_type", truncate_to_month("pickup_datetime").alias("pickup_month")
        )
        .agg(
            F.count("*").alias("total_trips"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_FARE_QUANTILES)
            ),
        )
    )


def summarize_files(trips: DataFrame, summaries: Table) -> None:
    """Upsert each source file's row count and HLL sketch of distinct trips into `summaries`."""
    file_key = ["taxi_type", "source_file"]
    sketches = (
        with_finite(trips, "trip_distance")
        .groupBy(*file_key)
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch(*STAGING_KEY).alias("sketch"),
        )
    )
    upsert(summaries, sketches, file_key)


def distinct_trip_estimates(summaries: DataFrame) -> DataFrame:
    """Return row counts and distinct trip estimates per file and per fleet (null `source_file`)."""
    grouping_sets = [["taxi_type", "source_file"], ["taxi_type"]]
    return summaries.groupingSets(grouping_sets, "taxi_type", "source_file").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trips"),
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per file and fleet from one stored HLL sketch per file.

    Sketches are mergeable, so fleet totals count a redelivered trip once, and adding a file does
    not require rescanning earlier ones.
    """
    summaries = create_scratch_table(spark, "file-sketches")
    summarize_files(all_trips(spark, data_dir), summaries)
    return distinct_trip_estimates(summaries.read())


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the routes that account for at least `min_share` of all trips.

    The counts are exact, since each task's partial aggregate over all routes is no larger than a
    frequent-items sketch would be.
    """
    trips_with_route = all_trips(spark, data_dir).filter(all_not_null(*ROUTE_COLUMNS))
    routes = trips_with_route.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("estimated_trips")
    )
    routes = materialize(routes, "routes")
    with_total = routes.withColumn(
        "all_trips", routes.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(F.col("estimated_trips") >= min_share * F.col("all_trips"))
