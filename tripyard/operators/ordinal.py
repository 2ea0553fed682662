"""Global row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.storage.scratch import materialize


def with_row_index(
    df: DataFrame, order: Sequence[Column], name: str = "row_index"
) -> DataFrame:
    """Add column `name` with a consecutive, zero-based row index sorted by `order`.

    Rows are numbered within each partition of a range-partitioned sort, then offset using the
    partition row counts. The sorted rows are materialised because recomputing the sort would sample
    different range boundaries. Tied rows share a partition, so `order` should end with a
    tie-breaker column.
    """
    numbered = df.orderBy(*order).withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    numbered = materialize(numbered, "sorted")
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = F.coalesce(F.sum("rows").over(preceding_window), F.lit(0))
    offsets = (
        numbered.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.min("_serial").alias("first"))
        .select("_range", (preceding_count - F.col("first")).alias("_shift"))
    )
    index = F.col("_serial") + F.col("_shift")
    # Safe to broadcast: there is one offset per sort partition, regardless of the row count.
    return numbered.join(F.broadcast(offsets), "_range").select(
        index.alias(name), *df.columns
    )
