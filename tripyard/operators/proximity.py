"""Event counts within a time window around each row, without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import all_not_null
from tripyard.functions.times import epoch_millis


def with_nearby_count(
    df: DataFrame,
    events: DataFrame,
    name: str,
    key: str,
    time_col: str,
    radius_seconds: int,
) -> DataFrame:
    """Add column `name` counting events with the same `key` within `radius_seconds` of each row.

    Bounds are inclusive, with millisecond precision, and null keys or timestamps never match. Each
    event increments the count over a fixed-length interval. Time is split into buckets of that
    length, so an interval covers the end of one bucket and the start of the next. Each bucket's
    running count therefore depends only on its own deltas, at most one per millisecond.
    """
    interval_ms = 2 * radius_seconds * 1000 + 1
    start = F.col("opens")
    end = start + interval_ms
    delta_expr = F.stack(
        F.lit(3),
        *(start, F.lit(1)),
        *(end - F.pmod(end, interval_ms), F.lit(1)),
        *(end, F.lit(-1)),
    )
    deltas = (
        events.filter(all_not_null(key, time_col))
        .select(key, (epoch_millis(time_col) - radius_seconds * 1000).alias("opens"))
        .select(key, delta_expr.alias("_instant", "change"))
    )
    probes = df.withColumn("_instant", epoch_millis(time_col))
    bucket = F.col("_instant") - F.pmod("_instant", interval_ms)
    counts = (
        deltas.union(
            probes.filter(all_not_null(key, time_col)).select(key, "_instant", F.lit(0))
        )
        .groupBy(key, "_instant")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            name,
            F.sum("change").over(Window.partitionBy(key, bucket).orderBy("_instant")),
        )
    )
    joined = probes.join(counts, [key, "_instant"], "left").fillna({name: 0})
    return joined.select(*df.columns, name)
