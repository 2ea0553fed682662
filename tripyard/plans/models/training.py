"""Shared model helpers: the time-based train/test split and trip duration validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import minutes_between, timestamp_literal

TEST_START = "2025-10-01"
MIN_MINUTES, MAX_MINUTES = 1.0, 180.0


def is_training(test_start: str) -> Column:
    """Return whether a trip is in the training set. A time split avoids leaking future data."""
    return F.col("pickup_datetime") < timestamp_literal(test_start)


def with_minutes(trips: DataFrame) -> DataFrame:
    """Add each trip's duration as `minutes`."""
    return trips.withColumn(
        "minutes", minutes_between("pickup_datetime", "dropoff_datetime")
    )


def plausible_duration() -> Column:
    """Return whether a trip's `minutes` is within the plausible range."""
    return F.col("minutes").between(MIN_MINUTES, MAX_MINUTES)
