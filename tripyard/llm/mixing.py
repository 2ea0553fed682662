"""Mix sources to target weights using Pareto order sampling (Rosén, 1997), in pure Spark SQL.

Each document is first replicated floor(target / source size) times. The remainder of the target is
filled by weighted sampling without replacement: documents are ranked by the ratio of random odds to
inclusion odds, and those with the smallest ratios get one extra copy.

Only a rank cutoff per source is computed, from a narrow projection. No source is sorted in a single
task, and the text is not shuffled as long as the per-source table is small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.corpus import word_count
from tripyard.operators.frames import broadcast_if_small
from tripyard.session import force_skew_join_optimization
from tripyard.storage.scratch import materialize, release

_PLAN_COLUMNS = ("source_size", "target")
# Each cutoff search step subdivides one bin. After the last step, ranks differ only by rounding.
_BINS_PER_STEP = 32
_MAX_STEPS = 11
# Less than the logarithm of any positive double.
_ALWAYS_SAMPLED_RANK = -1000.0


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get a weight of 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_idx % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    total_share: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
    importance: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` to rows with `doc_id` and `source`.

    A budget of `total_share` times the total size is allocated across sources by `weight`, an
    expression evaluated on one row per source. Each `target` is capped at `max_copies` times the
    source's size, and the excess is redistributed to the other sources. `size` defaults to the word
    count of `text`. Each source's output is within half a document of its target. Inclusion
    probabilities are proportional to `importance(size)`, which must be positive; the default
    slightly favors full documents over fragments.

    A null source is treated as its own source. Null or empty text has size 0 and gets no copies.
    The random draw depends only on `seed`, `doc_id` and the size, so results are deterministic, and
    rows that tie on these (duplicate rows, null IDs) are sampled as one document. Input columns are
    preserved unless an output column has the same name.
    """
    size = word_count() if size is None else F.coalesce(size.cast("bigint"), F.lit(0))
    sized_docs = docs.withColumn("size", size)
    sizes = materialize(sized_docs.select("doc_id", "source", "size"), "sizes")
    quotas = materialize(
        _compute_quotas(sizes, weight, total_share, max_copies, importance), "quotas"
    )

    def compute_rank(quota: Column) -> Column:
        return pareto_rank(
            quota["chance_per_importance"] * importance(F.col("size")), seed
        )

    cutoffs = _find_rank_cutoffs(sizes, quotas, compute_rank)
    plan = materialize(quotas.join(cutoffs, "_source", "left"), "mix")
    release(sizes, quotas)
    quota, cutoff = F.col("_quota"), F.col("_cutoff")
    within_cutoff = F.when(cutoff["taken"], compute_rank(quota) <= cutoff["high"])
    sampled = F.coalesce(
        within_cutoff, compute_rank(quota) < cutoff["low"], F.lit(False)
    )
    copies = F.when(
        F.col("size") > 0, quota["whole_copies"] + sampled.cast("int")
    ).otherwise(0)
    return (
        _join_by_source(sized_docs, plan)
        .withColumns({name: quota[name] for name in _PLAN_COLUMNS} | {"copies": copies})
        .drop(*plan.columns)
    )


def mix_sources(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Return each row of `docs` unchanged, repeated as many times as `plan_mix` assigns."""
    packed = docs.withColumn("_row", F.struct("*"))
    row_copies = F.array_repeat("_row", F.col("copies"))
    return plan_mix(packed, weight, **options).select(F.inline(row_copies))


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    force_skew_join_optimization(df.sparkSession)
    # Wrap the join key in a struct to make the join null-safe.
    keyed = df.drop(*per_source.columns).withColumn("_source", F.struct("source"))
    return keyed.join(broadcast_if_small(per_source), "_source")


def _compute_quotas(
    sizes: DataFrame,
    weight: Column,
    total_share: float,
    max_copies: int,
    importance: Callable[[Column], Column],
) -> DataFrame:
    """Compute each source's target and split it into whole copies and a remainder to sample."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * importance(F.col("size"))).alias("mass"),
    )
    targets = _with_targets(
        sources.withColumn("weight", weight), total_share, max_copies
    )
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sample_size = F.col("target") - whole_copies * F.col("source_size")
    quota = F.struct(
        *_PLAN_COLUMNS,
        whole_copies.cast("int").alias("whole_copies"),
        sample_size.alias("sample_size"),
        F.try_divide(sample_size, "mass").alias("chance_per_importance"),
    )
    return targets.select(F.struct("source").alias("_source"), quota.alias("_quota"))


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add each source's `target` using closed-form water-filling.

    Sources reach their caps in order of cap / weight. Each source gives a candidate water level,
    assuming all preceding sources are capped. The true level is the maximum of these candidates.
    """
    cap = (F.col("source_size") * max_copies).cast("double")
    window = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = total_share * F.sum("source_size").over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    following_weight = F.sum("weight").over(full_window) - F.sum("weight").over(
        running_window
    )
    level = F.when(
        F.col("weight") > 0, remaining_budget / (following_weight + F.col("weight"))
    )
    allocation = F.coalesce(
        F.max("level").over(full_window) * F.col("weight"), F.lit(0.0)
    )
    return sources.withColumn("level", level).withColumn(
        "target", F.least(cap, allocation)
    )


def pareto_rank(inclusion_prob: Column, seed: int) -> Column:
    """Return log(random odds / inclusion odds), or null if `inclusion_prob` is zero or null."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2**52
    odds_ratio = F.try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    return F.when(inclusion_prob >= 1, _ALWAYS_SAMPLED_RANK).otherwise(
        F.log(odds_ratio)
    )


def rank_bin(rank: Column, step: int) -> Column:
    """Assign ranks to ordered bins that subdivide those of the previous step.

    Step 0 produces a few dozen bins regardless of the inclusion probability.
    """
    return F.floor(rank * float(_BINS_PER_STEP**step))


def _find_rank_cutoffs(
    sizes: DataFrame, quotas: DataFrame, rank_fn: Callable[[Column], Column]
) -> DataFrame:
    """Find the rank at which each source reaches its sample size.

    `taken` is true if including the documents at the cutoff gets at least as close to that size.
    """
    quota = F.col("_quota")
    ranked = _join_by_source(sizes.filter("size > 0"), quotas)
    ranked = materialize(
        ranked.select("source", "size", rank_fn(quota).alias("rank")), "ranks"
    )
    initial_range = {
        "low": F.lit(-inf),
        "high": F.lit(inf),
        "missing": quota["sample_size"],
    }
    ranges = quotas.withColumns(initial_range)
    for step in range(_MAX_STEPS):
        ranges = materialize(
            _narrow_rank_ranges(ranges, ranked, step), "cutoffs", superseding=ranges
        )
        if ranges.filter("low < high").isEmpty():
            break
    release(ranked)
    include_cutoff = (F.col("words") / 2 <= F.col("missing")).alias("taken")
    return ranges.select(
        "_source", F.struct("low", "high", include_cutoff).alias("_cutoff")
    )


def _narrow_rank_ranges(ranges: DataFrame, ranked: DataFrame, step: int) -> DataFrame:
    """Narrow each source's rank range to the bin where the cumulative size reaches `missing`."""
    bins = (
        _join_by_source(ranked, ranges)
        .filter("rank BETWEEN low AND high")
        .groupBy("_source", "missing", rank_bin(F.col("rank"), step).alias("bin"))
        .agg(
            F.min("rank").alias("low"),
            F.max("rank").alias("high"),
            F.sum("size").alias("words"),
        )
    )
    preceding_size = F.sum("words").over(
        Window.partitionBy("_source").orderBy("bin")
    ) - F.col("words")
    remaining = bins.withColumn("missing", F.col("missing") - preceding_size)
    return remaining.filter("missing > 0 AND missing <= words").drop("bin")
