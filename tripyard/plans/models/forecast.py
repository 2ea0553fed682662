"""Forecast a week of hourly pickups per zone from the weekly seasonality of historical demand."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_input
from tripyard.functions.times import add_seconds, timestamp_literal
from tripyard.periods import Interval

_HOURS_PER_WEEK = 168

# A zone's own hourly profile outweighs the citywide prior above this many pickups.
_PRIOR_PICKUPS = 100


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    week_start: str = "2025-11-03",
) -> DataFrame:
    """Return a week of forecast and actual pickups per zone and hour.

    The model is fitted on data from `start` up to `week_start`. A zone's pickups are distributed
    across hours by its own hourly profile, smoothed toward the citywide profile, and across days
    of the week by the citywide distribution for that hour.
    """
    history = Interval.of(start, week_start).whole_days()
    forecast_week = Interval(
        history.end, history.end + timedelta(hours=_HOURS_PER_WEEK)
    )
    join_keys = ["location_id", "weekday", "hour"]
    pickups = (
        all_trips(spark, data_dir)
        .filter(Interval(history.start, forecast_week.end).contains("pickup_datetime"))
        .groupBy(
            "pu_location_id", F.weekday("pickup_datetime"), F.hour("pickup_datetime")
        )
        .agg(
            *(
                F.count_if(interval.contains("pickup_datetime"))
                for interval in (history, forecast_week)
            )
        )
        .toDF(*join_keys, "past", "actual_trips")
    )
    hour_offsets = F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))
    grid = (
        read_input(spark, data_dir, "taxi_zones")
        .select("location_id", F.explode(hour_offsets).alias("n"))
        .withColumn(
            "hour_start",
            add_seconds(timestamp_literal(forecast_week.start), F.col("n") * 3600),
        )
        .withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
        .join(pickups, join_keys, "left")
        .fillna({"past": 0, "actual_trips": 0})
        .withColumn("city_slot", _sum_over_partition("past", "hour", "weekday"))
    )

    zone_total = _sum_over_partition("past", "location_id")
    zone_hour_total = _sum_over_partition("past", "location_id", "hour")
    city_total = _sum_over_partition("city_slot", "location_id")
    city_hour_total = _sum_over_partition("city_slot", "location_id", "hour")
    prior_hour_pickups = _PRIOR_PICKUPS * F.try_divide(city_hour_total, city_total)
    hour_share = (zone_hour_total + prior_hour_pickups) / (zone_total + _PRIOR_PICKUPS)
    day_share = F.try_divide(
        "city_slot", city_hour_total * _weekday_counts(history)[F.col("weekday")]
    )
    forecast = F.coalesce(zone_total * hour_share * day_share, F.lit(0.0)).alias(
        "forecast_trips"
    )
    return grid.select("location_id", "hour_start", "actual_trips", forecast)


def _sum_over_partition(column: str, *partition_columns: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*partition_columns))


def _weekday_counts(interval: Interval) -> Column:
    """Count the occurrences of each day of the week, Monday first, in an interval of whole days."""
    counts = Counter(
        (interval.start.weekday() + n) % 7
        for n in range((interval.end - interval.start).days)
    )
    return F.lit([counts[weekday] for weekday in range(7)])
