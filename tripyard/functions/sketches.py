"""Sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate distinct value combinations into a HyperLogLog sketch, treating nulls as equal."""
    # xxhash64 skips nulls, so (null, x) and (x, null) would collide without the null flags.
    return F.hll_sketch_agg(
        F.xxhash64(*columns, *map(F.isnull, columns)), _REGISTER_BITS
    )
