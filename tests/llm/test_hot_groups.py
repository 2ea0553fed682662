"""Test that skewed join partitions are split when lookup tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tripyard.llm import mixing, near_dedup, substring_dedup
from tripyard.operators import frames
from tripyard.session import temporary_settings
from tripyard.storage.scratch import materialize

NUM_DUPLICATES = 1500

# Disable auto-broadcast and scale the AQE thresholds down to this small dataset.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}

# Each operator, paired with a predicate that matches only the duplicates in its output.
OPERATORS = {
    "repeated spans": (substring_dedup.remove_repeated_spans, "n_removed = 40"),
    "near copies": (near_dedup.with_copy_classes, f"class_size = {NUM_DUPLICATES}"),
    "mixing": (
        lambda docs: mixing.plan_mix(docs, F.lit(1.0)),
        f"source_size = {40 * NUM_DUPLICATES}",
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    """Many duplicates of one text from one source, plus 30 unique texts from distinct sources."""
    group = F.greatest("id", F.lit(NUM_DUPLICATES - 1)).cast("string")
    words = F.transform(
        F.sequence(F.lit(1), F.lit(40)), lambda n: F.concat_ws("-", group, n)
    )
    df = spark.range(NUM_DUPLICATES + 30, numPartitions=8).select(
        F.col("id").alias("doc_id"),
        group.alias("source"),
        F.array_join(words, " ").alias("text"),
    )
    return materialize(df, "hot")


@pytest.mark.parametrize("name", OPERATORS)
def test_join_to_documents_splits_skewed_partition(spark, monkeypatch, docs, name):
    for module in (frames, substring_dedup):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 0)
    operator, is_duplicate = OPERATORS[name]
    with temporary_settings(spark, LOW_THRESHOLD_CONF):
        result = operator(docs).withColumn("is_copy", F.expr(is_duplicate))
        assert sorted(row.doc_id for row in result.collect() if row.is_copy) == [
            *range(NUM_DUPLICATES)
        ]
        assert "skew=true" in get_physical_plan(result)
