"""Exact order statistics per group.

Spark's exact `percentile` holds all distinct values of a group in one task's memory. This module
computes value counts in one scan and accumulates them in chunks, using sorts that spill to disk.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import all_not_null, any_of
from tripyard.storage.scratch import materialize

# Maps a group's value count to a one-based position in its sorted values.
Position = Callable[[Column], Column]

_CHUNKS_PER_DOUBLING = 4


def values_at(
    df: DataFrame, by: Sequence[str], column: str, positions: Mapping[str, Position]
) -> DataFrame:
    """Return each group's `value_count` and the value at each named position in sort order.

    Rows with a null in `by` or `column` are excluded.
    """
    counts = materialize(df.groupBy(*by, column).count(), "value-counts")
    value = F.col(column).cast("double")
    chunk = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _CHUNKS_PER_DOUBLING)
    counts = counts.filter(all_not_null(*by, column)).withColumn("chunk", chunk)

    group_window = Window.partitionBy(*by)
    chunks = (
        counts.groupBy(*by, "chunk")
        .agg(F.sum("count").alias("count"))
        .withColumn("value_count", F.sum("count").over(group_window))
        .withColumn("last", F.sum("count").over(group_window.orderBy("chunk")))
    )
    preceding_count = F.col("last") - F.col("count")
    conditions = {
        name: position(F.col("value_count")).between(preceding_count + 1, F.col("last"))
        for name, position in positions.items()
    }
    # Only the few chunks that contain a requested position need to be sorted.
    target_chunks = chunks.filter(any_of(conditions.values())).select(
        *by, "chunk", "value_count", preceding_count.alias("before")
    )
    last = F.col("before") + F.sum("count").over(
        Window.partitionBy(*by, "chunk").orderBy(column)
    )
    ranked = counts.join(target_chunks, [*by, "chunk"]).withColumn("last", last)
    return ranked.groupBy(*by, "value_count").agg(
        *(
            F.max(F.when(cond, F.col(column))).alias(name)
            for name, cond in conditions.items()
        )
    )


def interpolated_quantiles(
    df: DataFrame, by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `value_count` and the named quantiles, using linear interpolation."""
    positions: dict[str, Position] = {}
    quantile_cols = []
    for name, quantile in quantiles.items():
        lower, upper = f"{name}_below", f"{name}_above"
        positions[lower] = lambda count, q=quantile: F.floor((count - 1) * q) + 1
        positions[upper] = lambda count, q=quantile: F.ceil((count - 1) * q) + 1
        fraction = (F.col("value_count") - 1) * quantile % 1
        quantile_cols.append(
            (F.col(lower) + (F.col(upper) - F.col(lower)) * fraction).alias(name)
        )
    return values_at(df, by, column, positions).select(
        *by, "value_count", *quantile_cols
    )
