import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns, split_words
from tests.support import get_physical_plan, collect_sorted
from tripyard.llm import queries
from tripyard.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    pareto_rank,
    plan_mix,
    rank_bin,
)
from tripyard.session import create_local_dataframe

SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.copies in (0, 1, 2)
            for row in source_rows
        )
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_skewed_sources_meet_targets_deterministically(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "￮", "😀", None], [9, 4, 3, 2, 1, 5], k=4000
    )
    rows = [(n, source, "w " * rng.randrange(60)) for n, source in enumerate(sources)]
    docs = create_local_dataframe(spark, [*rows, (-1, "empty", None)], SCHEMA)
    weights = cyclic_weights([5, 2, 1])
    plan = plan_mix(docs, weights)
    assert_meets_targets(plan.collect())
    assert collect_sorted(plan_mix(docs.repartition(5), weights)) == collect_sorted(
        plan
    )


def test_sampling_probability_is_proportional_to_importance(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("source")
    )
    size = F.col("doc_id") % 2 * 2 + 1
    plan = plan_mix(
        docs, F.lit(1.0), total_share=0.5, size=size, importance=lambda size: size
    )
    sampling_rates = dict(plan.groupBy("size").avg("copies").collect())
    assert sampling_rates == pytest.approx({1: 0.2, 3: 0.6}, abs=0.03)


@pytest.mark.parametrize("chance", [1e-9, 0.5, 1 - 1e-9])
def test_rank_bin_count_and_size_are_bounded_for_any_probability(spark, chance):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("size")
    )
    rank = pareto_rank(F.lit(chance), 0)
    bins = docs.groupBy(rank_bin(rank, 0), rank_bin(rank, 1)).count().collect()
    sub_bin_counts = Counter(coarse for coarse, _, _ in bins)
    assert len(sub_bin_counts) <= 32 and max(sub_bin_counts.values()) <= 32
    # The logistic density is at most 1/4, so the largest expected bin size is 40,000 / 128.
    assert max(size for _, _, size in bins) < 400


def test_always_samples_documents_with_probability_one(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("source")
    )
    size = F.when(F.col("doc_id") < 10, 100).otherwise(1)
    plan = plan_mix(
        docs, F.lit(1.0), total_share=0.5, size=size, importance=lambda size: size
    )
    assert dict(plan.groupBy("size").sum("copies").collect()) == {100: 10, 1: 495}


def test_upsamples_edge_case_rows_unchanged(spark):
    included_rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, None, "c"),
        (2, "x", "w " * 100_000),
    ]
    excluded_rows = [(3, "x", None), (4, "x", ""), (5, "unweighted", "w " * 100_000)]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, included_rows + excluded_rows, SCHEMA),
        "size",
        "copies",
        "_row",
        "_quota",
    )
    result = mix_sources(docs, named_weights({None: 1.0, "x": 1.0}))
    assert result.columns == docs.columns
    assert Counter(tuple(row) for row in result.collect()) == Counter(
        (*row, *["clash"] * 5) for row in included_rows * 2
    )


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            create_local_dataframe(spark, [], SCHEMA), cyclic_weights([1])
        ).collect()
        == []
    )


def test_query_meets_targets_without_python_udfs(spark, corpus_dir, corpus_texts):
    result = queries.source_mix(spark, corpus_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result))
    assert_meets_targets(rows := result.collect())
    assert all(row.size == len(split_words(corpus_texts[row.doc_id])) for row in rows)
    assert all(row.taken == row.size * row.copies for row in rows)
