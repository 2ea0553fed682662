"""Compute trip anomaly scores to detect meter faults and fraud.

Each trip has five signals: distance, duration, fare, pace, and the fare's deviation from the
fleet's tariff. Their baseline mean and standard deviation are estimated per route from plausible
trips only, so faulty records cannot inflate the variance. Routes with few trips are smoothed toward
the baseline for their borough pair, which is in turn smoothed toward the fleet baseline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_input
from tripyard.fleets import ROUTE_COLUMNS
from tripyard.operators.frames import broadcast_if_small, join_null_safe, with_finite
from tripyard.plans.models.tariff import fit_tariffs, is_plausible, tariff_fare
from tripyard.plans.models.training import with_minutes
from tripyard.storage.scratch import materialize
from tripyard.zones import with_area

SIGNALS = ("distance", "duration", "fare", "pace", "tariff")

# A trip is flagged when the absolute z-score of any signal reaches this value.
THRESHOLD = 6.0

# Weight of the parent level's prior, as a pseudo-count of trips.
_PRIOR_TRIPS = 5

# Floor the standard deviation so a difference of a few percent is never flagged, even on a
# flat-fare route.
_MIN_STDDEV = 0.05

_ROUTE_KEY = ["taxi_type", *ROUTE_COLUMNS]
_TRIP_COLUMNS = (
    "taxi_type",
    "source_file",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
    "trip_distance",
    "fare_amount",
)


def _with_signals(trips: DataFrame) -> DataFrame:
    """Add the signals on the asinh scale, which is log-like but handles zero and negative values."""
    tariffs = materialize(fit_tariffs(trips.filter(is_plausible())), "tariffs")
    distance, duration, fare = map(F.asinh, ("trip_distance", "minutes", "fare_amount"))
    signals = (
        distance,
        duration,
        fare,
        duration - distance,
        fare - F.asinh(tariff_fare()),
    )
    priced_trips = trips.join(tariffs, "taxi_type", "left").withColumn(
        "tariff_fare", tariff_fare()
    )
    return priced_trips.withColumns(dict(zip(SIGNALS, signals)))


def _compute_route_baselines(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each signal's smoothed moments (`_mean`, `_square`) per observed fleet and route."""
    moments = {f"{name}_mean": F.col(name) for name in SIGNALS}
    moments |= {f"{name}_square": F.col(name) * F.col(name) for name in SIGNALS}
    routes = trips.groupBy(*_ROUTE_KEY).agg(
        F.count_if(is_plausible()).alias("trips"),
        *(
            F.sum(F.when(is_plausible(), value)).alias(name)
            for name, value in moments.items()
        ),
    )
    routes = materialize(with_area(routes, zones), "route-moments")

    def compute_baselines(
        keys: Sequence[str], parent_baselines: DataFrame | None
    ) -> DataFrame:
        sums = routes.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("trips", *moments))
        )
        if parent_baselines is None:
            averages = {name: F.try_divide(name, "trips") for name in moments}
        else:
            sums = sums.join(
                parent_baselines,
                [key for key in parent_baselines.columns if key in keys],
            )
            averages = {name: _smooth_with_prior(name) for name in moments}
        baseline = F.struct(*(value.alias(name) for name, value in averages.items()))
        return sums.select(*keys, baseline.alias("normal"))

    area_baselines = compute_baselines(
        ["taxi_type", "area"], compute_baselines(["taxi_type"], None)
    )
    return materialize(
        compute_baselines([*_ROUTE_KEY, "area"], area_baselines).drop("area"), "normals"
    )


def _smooth_with_prior(moment: str) -> Column:
    prior = _PRIOR_TRIPS * F.col(f"normal.{moment}")
    return (F.coalesce(moment, F.lit(0.0)) + prior) / (F.col("trips") + _PRIOR_TRIPS)


def _z_score(signal: str) -> Column:
    """Return a signal's z-score relative to its baseline."""
    mean = F.col(f"normal.{signal}_mean")
    mean_square = F.col(f"normal.{signal}_square")
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(_MIN_STDDEV**2)))
    return (F.col(signal) - mean) / stddev


def score_trips(
    trips: DataFrame, zones: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each trip with its `anomaly_score`, the `main_signal` behind it, and `is_anomaly`.

    The score is the largest absolute z-score among the trip's signals, or null if all are null.
    """
    cleaned = with_finite(trips.select(*_TRIP_COLUMNS), "trip_distance", "fare_amount")
    trip_signals = _with_signals(with_minutes(cleaned))
    baselines = broadcast_if_small(_compute_route_baselines(trip_signals, zones))
    joined = join_null_safe(trip_signals, baselines, _ROUTE_KEY, "left")
    z_scores = joined.withColumns({name: _z_score(name) for name in SIGNALS})
    score = F.col("anomaly_score")
    signal_labels = (
        F.when(F.col(name) == score, f"high_{name}").when(
            -F.col(name) == score, f"low_{name}"
        )
        for name in SIGNALS
    )
    return z_scores.withColumn(
        "anomaly_score", F.greatest(*map(F.abs, SIGNALS))
    ).select(
        *_TRIP_COLUMNS,
        "minutes",
        "tariff_fare",
        score,
        F.coalesce(*signal_labels).alias("main_signal"),
        (score >= threshold).eqNullSafe(True).alias("is_anomaly"),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip of both fleets against its route baseline.

    Sort by `anomaly_score` to prioritize trips for review; `main_signal` names the largest deviation.
    """
    return score_trips(
        all_trips(spark, data_dir), read_input(spark, data_dir, "taxi_zones")
    )
