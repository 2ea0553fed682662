"""Event sessionisation by inactivity gap.

`session_window` sorts all events for a key in one task, and a city-wide session has no key at all.
This module reduces the data in three stages, each of which can be stored and partially recomputed:

1. Events are aggregated into *cells*, time buckets at most one gap long, so no session boundary
   can separate the events of a cell.
2. Each day's cells are merged into *runs*, which are sessions clipped to that day.
3. Runs that continue across midnight are merged into sessions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.times import calendar_date, add_seconds
from tripyard.operators.frames import join_null_safe
from tripyard.storage.scratch import materialize

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Sessionizer:
    """Group events into sessions that end `gap_seconds` after their last event.

    Events exactly one gap apart belong to the same session. With `shared`, session boundaries are
    computed across all keys; otherwise they are computed per key.
    """

    keys: Sequence[str]
    gap_seconds: int
    shared: bool

    def __post_init__(self) -> None:
        if not 0 < self.gap_seconds <= _SECONDS_PER_DAY:
            raise ValueError("the gap must be between one second and one day")

    def cut(self, events: DataFrame, time_col: str) -> DataFrame:
        """Run all three sessionisation stages with a single scan of the events."""
        return self.sessions(
            materialize(self.runs(self.cells(events, time_col)), "runs")
        )

    def cells(self, events: DataFrame, time_col: str) -> DataFrame:
        """Return `cell_start`, `first_event`, `last_event` and the `events` count per cell and key.

        This is a tumbling-window aggregation, so `events` may be a streaming DataFrame.
        """
        # Durations that evenly divide an hour never cross midnight or a table partition boundary.
        duration = max(
            seconds for seconds in range(1, self.gap_seconds + 1) if 3600 % seconds == 0
        )
        cells = events.groupBy(
            F.window(time_col, f"{duration} seconds"), *self.keys
        ).agg(
            F.min(time_col).alias("first_event"),
            F.max(time_col).alias("last_event"),
            F.count("*").alias("events"),
        )
        return cells.withColumn("cell_start", F.col("window.start")).drop("window")

    def runs(self, cells: DataFrame) -> DataFrame:
        """Return `day`, `first_event`, `last_event` and the `events` count per run and key."""
        daily_cells = cells.withColumn("day", calendar_date("cell_start"))
        return (
            self._widen(daily_cells, [*self._timeline, "day"])
            .groupBy("day", "first_event", "last_event", *self.keys)
            .agg(F.sum("events").alias("events"))
        )

    def sessions(self, runs: DataFrame) -> DataFrame:
        """Return `window_start`, `window_end` and the `events` count per session and key."""
        # Only runs within one gap of midnight can continue into another day. There are at most
        # two of those per day, so merging them across the full time range is cheap.
        midnight = F.col("day").cast("timestamp_ntz")
        early = add_seconds(midnight, self.gap_seconds)
        late = add_seconds(midnight, _SECONDS_PER_DAY - self.gap_seconds)
        boundary_runs = (
            runs.filter((F.col("first_event") <= early) | (F.col("last_event") >= late))
            .select(
                *self._timeline,
                F.col("first_event").alias("run"),
                "first_event",
                "last_event",
            )
            .distinct()
        )
        join_keys = [*self._timeline, "first_event"]
        merged = self._widen(boundary_runs, self._timeline).toDF(
            *join_keys, "linked_first", "linked_last"
        )
        start = F.coalesce("linked_first", "first_event")
        end = add_seconds(F.coalesce("linked_last", "last_event"), self.gap_seconds)
        return (
            join_null_safe(runs, merged, join_keys, "left")
            .groupBy(start.alias("window_start"), end.alias("window_end"), *self.keys)
            .agg(F.sum("events").alias("events"))
        )

    @property
    def _timeline(self) -> list[str]:
        return [] if self.shared else list(self.keys)

    def _widen(self, spans: DataFrame, by: Sequence[str]) -> DataFrame:
        """Extend each span's `first_event` and `last_event` to its session's bounds within `by`."""
        window = Window.partitionBy(*by).orderBy("first_event")
        session_window = Window.partitionBy(*by, "first_event")
        previous_end = F.max("last_event").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = F.col("first_event") <= add_seconds(previous_end, self.gap_seconds)
        return (
            spans.withColumn(
                "opening", F.when(within_gap, None).otherwise(F.col("first_event"))
            )
            .withColumn("first_event", F.max("opening").over(window))
            .withColumn("last_event", F.max("last_event").over(session_window))
            .drop("opening")
        )
