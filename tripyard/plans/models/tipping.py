"""Predict whether a passenger paying by card will tip at least 20% of the fare."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_fleet_trips, read_input
from tripyard.fleets import YELLOW
from tripyard.functions.money import whole_cents
from tripyard.functions.numbers import finite_or_null
from tripyard.plans.models.training import TEST_START, is_training
from tripyard.storage.scratch import materialize, create_scratch_folder

_FARE_BANDS_PER_DOUBLING = 3
_HASH_BUCKETS = 1 << 14

# The L2 penalty has the weight of this many trips, so only rare feature values shrink to near zero.
_PRIOR_TRIPS = 5


def _features() -> dict[str, Column]:
    """Return the categorical features, excluding the tip and total to avoid target leakage."""
    features = {
        "origin": F.col("pu_location_id"),
        "fare_band": F.floor(F.log2("fare_amount") * _FARE_BANDS_PER_DOUBLING),
        "rate": F.col("ratecode_id"),
        "part_of_day": F.floor(F.hour("pickup_datetime") / 6),
    }
    return {name: value.cast("string") for name, value in features.items()}


def card_trips(trips: DataFrame, payment_lookup: DataFrame) -> DataFrame:
    """Filter to card trips with a valid fare and tip, and add the `generous` label."""
    card_type_ids = payment_lookup.filter(F.col("payment_type_name") == "card").select(
        "payment_type_id"
    )
    has_valid_amounts = (finite_or_null("fare_amount") > 0) & (
        finite_or_null("tip_amount") >= 0
    )
    valid_trips = trips.filter(
        F.col("payment_type").isin(card_type_ids) & has_valid_amounts
    )
    return valid_trips.withColumn(
        "generous", 5 * whole_cents("tip_amount") >= whole_cents("fare_amount")
    )


def train_tip_model(trips: DataFrame, model_path: str) -> bool:
    """Fit a logistic regression on `generous` and save it to `model_path`, which must not exist.

    Return False if there are no trips. Trips with the same features and label are aggregated into
    one weighted row, so the cost of an optimiser iteration is independent of the trip count.
    """
    features = _features()
    labelled = trips.withColumns(
        {**features, "label": F.col("generous").cast("double")}
    )
    weighted_rows = materialize(
        labelled.groupBy(*features, "label").count(), "tip-cells"
    )
    trip_count = weighted_rows.agg(F.sum("count")).first()[0]
    if not trip_count:
        return False
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PRIOR_TRIPS / trip_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, regression]).fit(weighted_rows).save(model_path)
    return True


def predict_generous_tips(trips: DataFrame, model_path: str) -> DataFrame:
    """Score trips with a saved model, adding the `probability` of a generous tip."""
    scored = PipelineModel.load(model_path).transform(trips.withColumns(_features()))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )


def generous_tip_classifier(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """Return the `generous` label and its probability for yellow card trips from `test_start` on.

    Probabilities come from a saved model trained on earlier trips, and are null if there are none.
    """
    payment_lookup = read_input(spark, data_dir, "payment_lookup")
    trips = card_trips(read_fleet_trips(spark, data_dir, YELLOW), payment_lookup)
    test_trips = trips.filter(~is_training(test_start))
    model_path = f"{create_scratch_folder(spark, 'tip-model')}/model"
    if train_tip_model(trips.filter(is_training(test_start)), model_path):
        scored = predict_generous_tips(test_trips, model_path)
    else:
        scored = test_trips.withColumn("probability", F.lit(None).cast("double"))
    trip_columns = ("pickup_datetime", "pu_location_id", "fare_amount")
    return scored.select(*trip_columns, "generous", "probability")
