"""Streaming sessionization of green pickups, where late rides can extend or merge sessions.

Spark's session windows require a grouping key and emit a session only after the watermark closes
it. These jobs instead keep counts per short time bucket (cell) as state, which can be distributed
across any number of tasks. Each batch aggregates the days whose cells changed and recomputes the
surrounding sessions, so even an unbounded session costs only one row per earlier day and location.
"""

import json
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import GREEN
from tripyard.functions.columns import any_of
from tripyard.functions.times import calendar_date, add_seconds, timestamp_literal
from tripyard.operators.sessions import Sessionizer
from tripyard.periods import Interval, merge_intervals
from tripyard.session import cached
from tripyard.sources.topics import Topic
from tripyard.storage import files
from tripyard.storage.strategies import replace_where, upsert
from tripyard.storage.table import Layout, Table
from tripyard.streaming.job import StreamJob, create_scratch_job, get_stored_topic

GAP_SECONDS = 300

_EPOCH = datetime(1970, 1, 1)
_KEYS = ["pu_location_id"]
_SESSION_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, pu_location_id bigint, num_trips bigint"""


def keep_sessions(
    job: StreamJob, topic: Topic, *, city_wide: bool, gap_seconds: int = GAP_SECONDS
) -> Table:
    """Maintain trip counts per session and pickup location, deleting superseded sessions.

    With `city_wide`, a pickup anywhere extends the session; otherwise sessions are per location.
    """
    name = "city_sessions" if city_wide else "location_sessions"
    sessionizer = Sessionizer(_KEYS, gap_seconds, shared=city_wide)
    cells = job.table(f"{name}_cells", "cell_start")
    runs = Table(job.spark, f"{job.folder}/{name}_runs", Layout("day", "day"))
    sessions = job.table(name, "window_start")
    sessions.create_if_absent(_SESSION_SCHEMA)
    partition_ranges = _PartitionDateRanges(sessions)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert(cells, batch_df, ["cell_start", *_KEYS])
        changed_days = _get_covered_days(batch_df, "first_event", "last_event")
        if not changed_days:
            return
        runs.overwrite_partitions(
            sessionizer.runs(cells.read_during(*changed_days)), ()
        )

        # A session overlapping a changed day consists of that day's runs and of stored sessions
        # that also overlap it, so the days those sessions cover contain all the required runs.
        is_affected = _session_overlaps_days(changed_days, gap_seconds)
        superseded_df = sessions.read(
            partition_ranges.reaching(changed_days, gap_seconds)
        ).filter(is_affected)
        superseded_days = _get_covered_days(superseded_df, "window_start", "window_end")
        affected_days = merge_intervals([*changed_days, *superseded_days])
        recomputed_df = sessionizer.sessions(runs.read_during(*affected_days)).filter(
            is_affected
        )
        with cached(
            recomputed_df.withColumnRenamed("events", "num_trips")
        ) as recomputed_df:
            partition_ranges.extend(recomputed_df)
            job.copy_changes(
                name, recomputed_df, ["window_start", *_KEYS], withdrawn=superseded_df
            )
            replace_where(
                sessions,
                recomputed_df,
                is_affected,
                sessions.partitions_in(*affected_days),
            )

    stream_df = sessionizer.cells(job.rides(topic, GREEN), "pickup_datetime")
    job.for_each_batch(name, stream_df, write_batch, "update")
    return sessions


class _PartitionDateRanges:
    """The minimum and maximum dates ever covered by each partition's sessions.

    Used to prune partitions that cannot overlap a batch's days. The ranges are persisted before
    the sessions are written, so after an interruption they may be too wide but never too narrow.
    """

    def __init__(self, sessions: Table) -> None:
        self._sessions = sessions
        self._path = f"{sessions.path}/extents.json"
        self._days = json.loads(
            files.read_text_file(sessions.spark, self._path) or "{}"
        )
        if not self._days and sessions.has_files():
            self.extend(sessions.read())

    def extend(self, df: DataFrame) -> None:
        bound_exprs = (
            F.unix_date(calendar_date(bound))
            for bound in (F.min("window_start"), F.max("window_end"))
        )
        for partition, *bounds in (
            df.groupBy(self._sessions.layout.label()).agg(*bound_exprs).collect()
        ):
            bounds += self._days.get(partition, [])
            self._days[partition] = [min(bounds), max(bounds)]
        files.write_text_file(self._sessions.spark, self._path, json.dumps(self._days))

    def reaching(self, days: list[Interval], gap_seconds: int) -> set[str]:
        margin_days = gap_seconds // 86_400 + 1
        day_ranges = [
            (
                (interval.start - _EPOCH).days,
                (interval.last - _EPOCH).days + margin_days,
            )
            for interval in days
        ]
        return {
            partition
            for partition, (min_day, max_day) in self._days.items()
            if any(start <= max_day and min_day <= end for start, end in day_ranges)
        }


def _get_covered_days(
    df: DataFrame, start_column: str, end_column: str
) -> list[Interval]:
    """Return the merged day intervals covered by the rows' time ranges.

    End dates are capped at `date.max` because a faulty clock can produce times at that limit.
    """
    date_ranges = (
        df.select(
            calendar_date(start_column),
            F.least(calendar_date(end_column), F.lit(date.max)),
        )
        .distinct()
        .collect()
    )
    return merge_intervals(Interval.of_days(first, last) for first, last in date_ranges)


def _session_overlaps_days(days: list[Interval], gap_seconds: int) -> Column:
    """Return whether a pickup on any of the given days could belong to a session."""
    return any_of(
        (F.col("window_end") >= timestamp_literal(interval.start))
        & (
            F.col("window_start")
            <= add_seconds(timestamp_literal(interval.end), gap_seconds)
        )
        for interval in days
    )


def stream_global_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-wide sessions from the stored green topic, with trip counts per location."""
    with create_scratch_job(spark, "city-sessions") as job:
        table = keep_sessions(job, get_stored_topic(data_dir, GREEN), city_wide=True)
    return table.read()


def stream_location_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions per pickup location from the stored green topic."""
    with create_scratch_job(spark, "location-sessions") as job:
        table = keep_sessions(job, get_stored_topic(data_dir, GREEN), city_wide=False)
    return table.read()
