"""Demand reports: hourly payment mix, daily trends, peak concurrency and pickup sessions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_fleet_trips, read_input
from tripyard.fleets import GREEN
from tripyard.functions.money import cents
from tripyard.functions.numbers import finite_or_null
from tripyard.functions.times import (
    calendar_date,
    explode_date_range,
    hour_start,
    timestamp_literal,
)
from tripyard.operators.running import with_running_sum
from tripyard.operators.sessions import Sessionizer
from tripyard.periods import Interval

_DAYS_PER_WEEK = 7


def hourly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts by payment type and the card tip rate per fleet, weekday and hour.

    Weekday 1 is Monday. The tip rate is tips divided by fares for card trips, excluding refunds.
    """
    payment_lookup = read_input(spark, data_dir, "payment_lookup").toDF(
        "payment_type", "payment"
    )
    trips = all_trips(spark, data_dir).filter(F.isnotnull("pickup_datetime"))
    is_card = F.col("payment") == "card"
    is_cash = F.col("payment") == "cash"
    is_valid_card_trip = (
        is_card
        & (finite_or_null("fare_amount") > 0)
        & (finite_or_null("tip_amount") >= 0)
    )
    tips, fares = (
        F.sum(F.when(is_valid_card_trip, cents(name)))
        for name in ("tip_amount", "fare_amount")
    )
    return (
        trips.join(payment_lookup, "payment_type", "left")
        .groupBy(
            "taxi_type",
            (F.weekday("pickup_datetime") + 1).alias("weekday"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(
            F.count_if(is_card).alias("card_trips"),
            F.count_if(is_cash).alias("cash_trips"),
            (F.count("*") - F.count_if(is_card | is_cash)).alias("other_trips"),
            F.try_divide(tips, fares).alias("card_tip_rate"),
        )
    )


def zone_daily_trend(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-12-01",
) -> DataFrame:
    """Return daily pickups per zone, with a 7-day moving average and week-over-week change.

    Days without pickups are zero-filled so that averages for low-volume zones are not inflated.
    """
    interval = Interval.of(start, end).whole_days()
    join_keys = ["location_id", "pickup_date"]
    pickups = (
        all_trips(spark, data_dir)
        .filter(interval.contains("pickup_datetime"))
        .groupBy("pu_location_id", calendar_date("pickup_datetime"))
        .count()
        .toDF(*join_keys, "total_trips")
    )
    days = explode_date_range(interval.start.date(), interval.last.date()).alias(
        "pickup_date"
    )
    date_spine = read_input(spark, data_dir, "taxi_zones").select("location_id", days)
    zone_window = Window.partitionBy("location_id").orderBy("pickup_date")
    return (
        date_spine.join(pickups, join_keys, "left")
        .fillna({"total_trips": 0})
        .withColumns(
            {
                "mean_7_days": F.avg("total_trips").over(
                    zone_window.rowsBetween(1 - _DAYS_PER_WEEK, 0)
                ),
                "week_change": F.col("total_trips")
                - F.lag("total_trips", _DAYS_PER_WEEK).over(zone_window),
            }
        )
    )


def peak_trips_in_progress(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return the peak concurrent trip count for each day of `year` and when it was first reached.

    A pickup is +1 and a dropoff is -1, so the running sum is the number of trips in progress.
    A zero-delta event at each midnight captures trips carried over from the previous day.
    """
    interval = Interval.of(date(year, 1, 1), date(year + 1, 1, 1))
    start = F.greatest("pickup_datetime", timestamp_literal(interval.start))
    deltas = F.stack(F.lit(2), start, F.lit(1), "dropoff_datetime", F.lit(-1))
    events = (
        all_trips(spark, data_dir)
        .filter(F.isnotnull("pickup_datetime") & (F.col("dropoff_datetime") > start))
        .select(deltas.alias("instant", "change"))
        .filter(interval.contains("instant"))
    )
    days = spark.range(1).select(
        explode_date_range(interval.start.date(), interval.last.date()).alias("day")
    )
    midnight_events = days.select(F.col("day").cast("timestamp_ntz"), F.lit(0))
    net_deltas = (
        events.union(midnight_events)
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = with_running_sum(
        net_deltas,
        "under_way",
        F.col("change"),
        by=[],
        order="instant",
        chunk=hour_start("instant"),
    )
    return concurrency.groupBy(calendar_date("instant").alias("trip_date")).agg(
        F.max("under_way").alias("peak_trips"),
        F.min_by("instant", F.struct(-F.col("under_way"), "instant")).alias("peak_at"),
    )


def pickup_sessions_backfill(
    spark: SparkSession, data_dir: str, gap_seconds: int = 300
) -> DataFrame:
    """Sessionize historical green pickups city-wide and count trips per session and location.

    This uses the same sessionization rule as the streaming job, so the batch and streaming tables
    can be compared or unioned.
    """
    pickups = read_fleet_trips(spark, data_dir, GREEN).filter(
        F.isnotnull("pickup_datetime")
    )
    sessionizer = Sessionizer(["pu_location_id"], gap_seconds, shared=True)
    return sessionizer.cut(pickups, "pickup_datetime").withColumnRenamed(
        "events", "num_trips"
    )
