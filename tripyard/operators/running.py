"""Running totals and maxima over groups of any size.

A window over a whole group sorts it in a single task. This module instead splits each group into
ordered chunks, aggregates each chunk to one row, and derives each chunk's starting value from the
preceding aggregates. The row-level window is then partitioned by chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import ColumnOrName


def with_running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    by: Sequence[str],
    order: str,
    chunk: Column,
) -> DataFrame:
    """Add column `name` with the running sum of `value` per group, including the current row.

    `chunk` must be non-decreasing in `order`, and should keep each chunk small.
    """

    def add_null_safe(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    return _with_running_aggregate(
        rows, name, value, F.sum, add_null_safe, by, order, chunk
    )


def with_running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    by: Sequence[str],
    order: str,
    chunk: Column,
) -> DataFrame:
    """Add column `name` with the running maximum of `value`. See `with_running_sum`."""
    return _with_running_aggregate(
        rows, name, value, F.max, F.greatest, by, order, chunk
    )


def _with_running_aggregate(
    rows: DataFrame,
    name: str,
    value: Column,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
    by: Sequence[str],
    order: str,
    chunk: Column,
) -> DataFrame:
    # A struct join key is null-safe, so rows with a null in `by` still match their chunk.
    chunked = rows.withColumn("_chunk", F.struct(*by, chunk.alias("_number")))
    preceding_window = (
        Window.partitionBy(*(f"_chunk.{key}" for key in by))
        .orderBy("_chunk._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_values = (
        chunked.groupBy("_chunk")
        .agg(aggregate(value).alias("_summary"))
        .select("_chunk", aggregate("_summary").over(preceding_window).alias("_start"))
    )
    window = (
        Window.partitionBy("_chunk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked.join(start_values, "_chunk")
        .withColumn(name, aggregate(value).over(window))
        .withColumn(name, combine(F.col("_start"), F.col(name)))
        .drop("_chunk", "_start")
    )
