"""Estimate each fleet's effective tariff with least squares regression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import all_trips
from tripyard.plans.models.training import (
    TEST_START,
    is_training,
    plausible_duration,
    with_minutes,
)
from tripyard.storage.scratch import materialize

_MAX_FARE, _MAX_MILES = 500, 100

# Distance and duration are treated as collinear when their 1 - r^2 is within rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def is_plausible() -> Column:
    """Return whether a trip's fare, distance and `minutes` are all within plausible ranges."""
    fare = F.col("fare_amount")
    miles = F.col("trip_distance")
    is_valid_fare = (fare > 0) & (fare <= _MAX_FARE)
    return is_valid_fare & (miles > 0) & (miles <= _MAX_MILES) & plausible_duration()


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit each fleet's tariff, returning `train_rows`, `intercept`, `per_mile` and `per_minute`.

    The coefficients are null if the solution is not unique. With two predictors the normal
    equations have a closed form, so the fit takes a single aggregation.
    """
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"
    miles_var = F.var_pop(miles)
    minutes_var = F.var_pop(minutes)
    predictor_cov = F.covar_pop(miles, minutes)
    miles_fare_cov = F.covar_pop(miles, fare)
    minutes_fare_cov = F.covar_pop(minutes, fare)
    determinant = miles_var * minutes_var - predictor_cov * predictor_cov
    determinant = F.when(
        determinant > _COLLINEARITY_TOLERANCE * miles_var * minutes_var, determinant
    )
    per_mile = (
        miles_fare_cov * minutes_var - minutes_fare_cov * predictor_cov
    ) / determinant
    per_minute = (
        minutes_fare_cov * miles_var - miles_fare_cov * predictor_cov
    ) / determinant
    return trips.groupBy("taxi_type").agg(
        F.count("*").alias("train_rows"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
            "intercept"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
    )


def tariff_fare() -> Column:
    """Return the predicted fare for a trip joined to its tariff coefficients."""
    distance_charge = F.col("per_mile") * F.col("trip_distance")
    return F.col("intercept") + distance_charge + F.col("per_minute") * F.col("minutes")


def fare_regression(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """Fit each fleet's tariff on pickups before `test_start` and report its RMSE on the rest.

    A tariff consists of a base fare, a price per mile and a price per minute. Implausible trips are
    excluded from both the training and test sets.
    """
    trips = with_minutes(all_trips(spark, data_dir)).filter(is_plausible())
    tariffs = materialize(fit_tariffs(trips.filter(is_training(test_start))), "tariffs")
    residual = F.col("fare_amount") - tariff_fare()
    test_trips = trips.filter(~is_training(test_start)).join(tariffs, "taxi_type")
    test_metrics = test_trips.groupBy("taxi_type").agg(
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg(residual * residual)).alias("test_rmse"),
    )
    return (
        tariffs.join(test_metrics, "taxi_type", "left")
        .fillna({"test_rows": 0})
        .select(
            "taxi_type",
            "train_rows",
            "test_rows",
            "intercept",
            "per_mile",
            "per_minute",
            "test_rmse",
        )
    )
