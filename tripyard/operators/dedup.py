"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefer_lowest(column: str) -> list[Column]:
    """Return sort keys that order a column ascending, nulls last."""
    return [F.isnull(column), F.col(column)]


def prefer_highest(column: str) -> list[Column]:
    """Return sort keys that order a numeric column descending, nulls last."""
    return [F.isnull(column), -F.col(column)]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[list[Column]] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by the sort keys in `prefer`. Null keys compare equal.

    The non-key columns break remaining ties, so the result does not depend on partitioning.
    Using an aggregation instead of a ranking window removes duplicates before the shuffle, so a
    skewed key does not overload a single task.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    sort_keys = [col for preference in prefer for col in preference]
    candidate = F.struct(
        *(c.alias(f"_rank_{i}") for i, c in enumerate(sort_keys)), *value_columns
    )
    deduplicated = df.groupBy(*keys).agg(F.min(candidate).alias("_best"))
    return deduplicated.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )
