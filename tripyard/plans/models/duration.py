"""Predict trip duration from features available at pickup.

Log duration is modeled as a sum of effects, so traffic scales a route's duration multiplicatively.
Effects are fitted from coarse to fine, each on the residuals of the previous ones. An unseen route
therefore falls back to its area's estimate, and a rare route is shrunk toward it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_fleet_trips, read_input
from tripyard.fleets import ROUTE_COLUMNS, YELLOW
from tripyard.functions.columns import all_not_null
from tripyard.plans.models.training import (
    MAX_MINUTES,
    MIN_MINUTES,
    TEST_START,
    is_training,
    plausible_duration,
    with_minutes,
)
from tripyard.storage.scratch import materialize, create_scratch_folder
from tripyard.storage.table import Table
from tripyard.zones import with_area

# Features in fitting order, each with the pseudo-count of trips that shrinks its effects toward zero.
_PRIOR_TRIPS = {"traffic": 5.0, "area": 5.0, "link": 0.5}


class DurationModel:
    """A duration model persisted in a folder as an intercept and one effects table per feature."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.base = Table(spark, f"{folder}/base")
        self.effects = {
            feature: Table(spark, f"{folder}/{feature}") for feature in _PRIOR_TRIPS
        }

    def train(self, trips: DataFrame, zones: DataFrame) -> None:
        """Fit the model to the trips' `minutes`, overwriting any previously saved model.

        The trips are scanned once. Fitting uses their aggregates per route and hour.
        """
        aggregates = trips.groupBy(*ROUTE_COLUMNS, _traffic_hour()).agg(
            F.sum(F.ln("minutes")).alias("log_minutes"), F.count("*").alias("trips")
        )
        aggregates = materialize(
            _with_route_features(aggregates, zones), "duration-cells"
        )
        self.base.replace(
            aggregates.agg((F.sum("log_minutes") / F.sum("trips")).alias("level"))
        )
        aggregates = self._start_estimate(aggregates)
        residual_sum = F.sum(F.col("log_minutes") - F.col("trips") * F.col("estimate"))
        for feature, prior_trips in _PRIOR_TRIPS.items():
            effect = residual_sum / (F.sum("trips") + prior_trips)
            self.effects[feature].replace(
                aggregates.groupBy(feature).agg(effect.alias("effect"))
            )
            aggregates = self._add_effect(aggregates, feature)

    def predict(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Add `predicted_minutes`, which is null only if the training set was empty."""
        scored = self._start_estimate(
            _with_route_features(trips.select("*", _traffic_hour()), zones)
        )
        for feature in _PRIOR_TRIPS:
            scored = self._add_effect(scored, feature)
        minutes = F.exp("estimate")
        clipped_minutes = (
            F.when(minutes < MIN_MINUTES, MIN_MINUTES)
            .when(minutes > MAX_MINUTES, MAX_MINUTES)
            .otherwise(minutes)
        )
        return scored.select(*trips.columns, clipped_minutes.alias("predicted_minutes"))

    def _start_estimate(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "estimate", F.lit(self.base.read().first().level).cast("double")
        )

    def _add_effect(self, df: DataFrame, feature: str) -> DataFrame:
        """Add a feature's saved effect to `estimate`. Values unseen in training contribute zero."""
        joined = df.join(self.effects[feature].read(), feature, "left")
        estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
        return joined.withColumn("estimate", estimate).drop("effect")


def _traffic_hour() -> Column:
    """Encode the pickup hour as 0-23 on weekdays and 24-47 on weekends."""
    is_weekend = F.weekday("pickup_datetime") >= 5
    return (F.hour("pickup_datetime") + 24 * is_weekend.cast("int")).alias("traffic")


def _with_route_features(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the route features: `area` and the direction-independent route key `link`."""
    undirected_route = F.concat_ws(
        " ", F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS)
    )
    return with_area(df, zones).withColumn("link", undirected_route)


def trip_duration_model(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """Return actual and predicted minutes for yellow trips from `test_start` onward."""
    zones = read_input(spark, data_dir, "taxi_zones")
    trips = with_minutes(read_fleet_trips(spark, data_dir, YELLOW))
    trips = trips.filter(plausible_duration() & all_not_null(*ROUTE_COLUMNS))
    model = DurationModel(spark, create_scratch_folder(spark, "duration-model"))
    model.train(trips.filter(is_training(test_start)), zones)
    test_trips = trips.filter(~is_training(test_start)).withColumnRenamed(
        "minutes", "actual_minutes"
    )
    return model.predict(
        test_trips.select("pickup_datetime", *ROUTE_COLUMNS, "actual_minutes"), zones
    )
