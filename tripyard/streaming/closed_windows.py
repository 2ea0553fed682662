"""Finalized five-minute window counts, with reconciliation of dropped late rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import YELLOW
from tripyard.operators.frames import join_null_safe
from tripyard.sources.topics import Topic
from tripyard.storage.table import Table
from tripyard.streaming.job import StreamJob, create_scratch_job, get_stored_topic
from tripyard.streaming.totals import upsert_totals
from tripyard.streaming.windows import ALLOWANCE_SECONDS, WINDOW_KEY, windowed

_EMITTED = "closed_windows"
_RECEIVED = "received_counts"


def _count_by_window(
    rides_df: DataFrame, count_column: str, lateness: str | None = None
) -> DataFrame:
    aggregations = [F.count("*").alias(count_column)]
    counts_df = windowed(
        rides_df, "5 minutes", ["pu_location_id"], aggregations, lateness=lateness
    )
    return counts_df.drop("window_end")


def emit_closed_windows(
    job: StreamJob, topic: Topic, lateness: str = f"{ALLOWANCE_SECONDS} seconds"
) -> Table:
    """Append yellow trip counts per location once, when each five-minute window closes.

    Rides that arrive later are dropped. Spark only reports the number of dropped groups, so a
    second, stateless query counts all received rides for `dropped_rides` to reconcile against.
    """
    rides_df = job.rides(topic, YELLOW).select("pickup_datetime", "pu_location_id")
    received_table = job.table(_RECEIVED, "window_start")
    received_table.create_if_absent(
        f"{_count_by_window(rides_df, 'all_trips').schema.toDDL()}, batch_id bigint"
    )

    def upsert_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        upsert_totals(
            received_table,
            _count_by_window(batch_df, "all_trips"),
            WINDOW_KEY,
            batch_id,
        )

    job.for_each_batch(_RECEIVED, rides_df, upsert_batch_counts)
    return job.append(_EMITTED, _count_by_window(rides_df, "num_trips", lateness))


def dropped_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the windows and locations where `emit_closed_windows` dropped rides, with counts.

    `folder` is the job's folder. The result covers windows up to and including the last one emitted.
    """
    job = StreamJob(spark, folder)
    emitted_df = job.table(_EMITTED).read()
    last_window_start = emitted_df.agg(F.max("window_start")).scalar()
    received_df = (
        job.table(_RECEIVED).read().filter(F.col("window_start") <= last_window_start)
    )
    joined_df = join_null_safe(received_df, emitted_df, WINDOW_KEY, "left").fillna(
        {"num_trips": 0}
    )
    dropped_count = (F.col("all_trips") - F.col("num_trips")).alias("dropped_trips")
    return joined_df.select(*WINDOW_KEY, "num_trips", dropped_count).filter(
        "dropped_trips > 0"
    )


def stream_closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored yellow topic and return trip counts for closed five-minute windows."""
    with create_scratch_job(spark, "closed-windows") as job:
        table = emit_closed_windows(
            job, get_stored_topic(data_dir, YELLOW, at_once=True)
        )
    return table.read()
