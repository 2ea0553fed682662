"""Audits of late-arriving trips and of refunds against earlier charges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import all_trips
from tripyard.fleets import ROUTE_COLUMNS, file_month
from tripyard.functions.columns import all_not_null
from tripyard.functions.money import whole_cents
from tripyard.functions.times import truncate_to_month


def late_filed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's trips by months late, to help size the lookback window for refreshes.

    `months_late` is 0 if the pickup month matches the file month, negative for a future-dated trip,
    and null if either month is unknown.
    """
    file_key = ["taxi_type", "source_file"]
    by_month = all_trips(spark, data_dir).groupBy(
        *file_key, truncate_to_month("pickup_datetime").alias("month")
    )
    months_late = (
        F.months_between(file_month("source_file"), "month")
        .cast("int")
        .alias("months_late")
    )
    counts = (
        by_month.count()
        .groupBy(*file_key, months_late)
        .agg(F.sum("count").alias("total_trips"))
    )
    file_row_count = F.sum("total_trips").over(Window.partitionBy(*file_key))
    return counts.withColumn("share", F.col("total_trips") / file_row_count)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refunds, charges and unmatched refunds for each refunded trip and amount.

    Charges and refunds are aggregated together rather than joined, so duplicates cannot fan out.
    """
    trip_key = [
        "taxi_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
    ]
    trips = all_trips(spark, data_dir).select(
        *trip_key, whole_cents("total_amount").alias("cents")
    )
    refund_count = F.count_if(F.col("cents") < 0)
    charge_count = F.count_if(F.col("cents") > 0)
    return (
        trips.filter(all_not_null("pickup_datetime", "cents"))
        .groupBy(*trip_key, (F.abs("cents") / 100).alias("amount"))
        .agg(
            refund_count.alias("refunds"),
            charge_count.alias("charges"),
            F.greatest(refund_count - charge_count, F.lit(0)).alias(
                "unmatched_refunds"
            ),
        )
        .filter(F.col("refunds") > 0)
    )
