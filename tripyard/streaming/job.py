"""Shared streaming job infrastructure: storage, triggers, dead letters and idempotent sinks."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripyard.dataset import input_path
from tripyard.fleets import Fleet
from tripyard.operators.dedup import deduplicate_by_key
from tripyard.session import (
    cached,
    create_local_dataframe,
    peak_core_count,
    temporary_settings,
)
from tripyard.sources.database import Database
from tripyard.sources.topics import BYTES_PER_BATCH, FolderTopic, Topic
from tripyard.storage.scratch import create_scratch_folder
from tripyard.storage.strategies import find_new_rows, upsert
from tripyard.storage.table import Layout, Table
from tripyard.streaming.messages import NO_PICKUP_TIME, decode, is_canonical_ride

logger = logging.getLogger(__name__)

CHECKPOINT_INTERVAL = "10 seconds"

_POLL_SECONDS = 1
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_DEAD_LETTER_COLUMNS = ("shard_id", "msg_offset", "payload", "reason")


@dataclass
class StreamJob:
    """A group of streaming queries whose tables and checkpoints share one folder.

    As a context manager, it waits for its queries on exit. A job restarted with the same folder
    resumes from its checkpoints.

    Attributes:
        continuous: Keep running after the backlog is processed, checkpointing every ten seconds.
        from_latest: Skip messages already on a topic when the job first starts.
        keeps_dead_letters: Store invalid messages. This scans the topic a second time, so enable
            it on only one of the jobs that share a topic.
        grain: Partition granularity of result tables, and thus the smallest unit an update
            rewrites. Defaults to a day for totals and an hour for individual rides.
        database: Database to replicate the job's results to, using the same table name.
        state_partitions: Number of state store partitions, fixed at first start. Defaults to one
            per core. Every batch commits each partition, so the session's setting for large
            shuffles would be far too high.
        state_on_disk: Store state in RocksDB, since without a watermark it outgrows any heap.
    """

    spark: SparkSession
    folder: str
    _: KW_ONLY
    continuous: bool = False
    from_latest: bool = False
    keeps_dead_letters: bool = True
    grain: str | None = None
    database: Database | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True

    def __post_init__(self) -> None:
        self.queries: dict[str, StreamingQuery] = {}
        # Spark drops late input after partial aggregation, so this counts groups and not rides.
        self.late_groups_dropped = 0
        self._last_reported_batch: dict[str, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def table(
        self, name: str, time_column: str | None = None, grain: str = "day"
    ) -> Table:
        """Return a table in the job's folder, partitioned by `time_column` if given."""
        partition_spec = (
            Layout(time_column, self.grain or grain) if time_column else None
        )
        return Table(self.spark, f"{self.folder}/{name}", partition_spec)

    def dead_letters(self, fleet: Fleet) -> Table:
        """Return a fleet's dead-letter table of invalid messages and rejection reasons."""
        return self.table(f"{fleet.name}_dead_letters")

    def rides(
        self, topic: Topic, fleet: Fleet, *, needs_pickup: bool = True
    ) -> DataFrame:
        """Return a stream of decoded rides, routing invalid messages to the dead-letter table."""
        bookmark_path = (
            f"{self.folder}/checkpoints/{fleet.name}_start"
            if self.from_latest
            else None
        )
        messages = topic.subscribe(self.spark, bookmark_path)
        is_valid = F.isnull("reason")
        if not needs_pickup:
            is_valid |= F.col("reason") == NO_PICKUP_TIME
        invalid_df = decode(messages.filter(~is_canonical_ride(fleet)), fleet).filter(
            ~is_valid
        )
        self.set_aside(
            f"{fleet.name}_dead_letters", invalid_df.select(*_DEAD_LETTER_COLUMNS)
        )
        return decode(messages, fleet).filter(is_valid).drop("reason")

    def set_aside(self, name: str, invalid_df: DataFrame) -> None:
        """Append a stream of invalid records to a table if `keeps_dead_letters` is enabled."""
        if self.keeps_dead_letters:
            self._append_files(name, invalid_df)

    def append(self, name: str, stream_df: DataFrame) -> Table:
        """Append a stream to a table with exactly-once semantics."""
        if self.database:
            self.for_each_batch(
                f"{name}_database", stream_df, partial(self._copy_additions, name)
            )
        return self._append_files(name, stream_df)

    def append_unseen(
        self,
        name: str,
        stream_df: DataFrame,
        keys: Sequence[str],
        time_column: str,
        grain: str,
    ) -> Table:
        """Append the first row per key to a table, keeping the lowest-sorting row within a batch.

        Rows are deduplicated against the target table, so the stream is stateless and duplicates
        are dropped however late they arrive. Rows with the same key must have the same
        `time_column` value, because only the matching partitions are scanned.
        """
        table = self.table(name, time_column, grain)
        table.create_if_absent(stream_df.schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_rows = deduplicate_by_key(find_new_rows(table, batch_df, keys), keys)
            self._copy_additions(name, new_rows, batch_id)
            table.append(new_rows)

        self.for_each_batch(name, stream_df, write_batch)
        return table

    def upsert(
        self,
        name: str,
        aggregated_df: DataFrame,
        keys: Sequence[str],
        time_column: str | None = None,
    ) -> Table:
        """Upsert a streaming aggregate into a table, keeping the latest row per key.

        Batches contain full aggregate values rather than increments, so writes are idempotent.
        """
        table = self.table(name, time_column)
        table.create_if_absent(aggregated_df.schema)

        def write_batch(batch_df: DataFrame, _: int) -> None:
            upsert(table, batch_df, keys)
            self.copy_changes(name, batch_df, keys)

        self.for_each_batch(name, aggregated_df, write_batch, "update")
        return table

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call `write_batch` with each batch and its ID. A crash replays the last batch."""

        def write_cached(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful stream's session disables adaptive execution, so it would neither handle
            # skew nor coalesce small files. The union rebinds the batch to the job's session.
            rebound_df = create_local_dataframe(
                self.spark, [], batch_df.schema.toDDL()
            ).union(batch_df)
            with cached(rebound_df):
                write_batch(rebound_df, batch_id)

        self._start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(write_cached),
        )

    def copy_changes(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert result rows into the job's database, if one is configured."""
        if self.database:
            self.database.upsert(df, name, keys, withdrawn)

    def _copy_additions(self, name: str, df: DataFrame, batch_id: int) -> None:
        if self.database:
            # The query ID is tied to the checkpoint, so a fresh start is not mistaken for a replay.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.database.append_once(df, name, f"{query_id}/{batch_id}")

    def _append_files(self, name: str, stream_df: DataFrame) -> Table:
        table = self.table(name)
        table.create_if_absent(stream_df.schema)
        self._start(
            name,
            stream_df.writeStream.format("parquet").option("path", table.data_path),
        )
        return table

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        if self.continuous:
            writer = writer.trigger(processingTime=CHECKPOINT_INTERVAL)
        else:
            writer = writer.trigger(availableNow=True)
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        num_partitions = self.state_partitions or peak_core_count(self.spark)
        settings = {"spark.sql.shuffle.partitions": num_partitions}
        if self.state_on_disk:
            settings["spark.sql.streaming.stateStore.providerClass"] = (
                _ROCKSDB_STATE_STORE_PROVIDER
            )
        with temporary_settings(self.spark, settings):
            self.queries[name] = writer.start()

    def wait(self) -> None:
        """Wait for all queries to terminate, raising as soon as one fails."""
        active_queries = dict(self.queries)
        while active_queries:
            for name, query in list(active_queries.items()):
                if query.awaitTermination(_POLL_SECONDS):
                    del active_queries[name]
                self._report_late_input(name, query)

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries.values():
            query.stop()

    def _report_late_input(self, name: str, query: StreamingQuery) -> None:
        # A continuous job is polled more often than it triggers, so the latest progress is enough.
        progress_reports = (
            [query.lastProgress] if self.continuous else query.recentProgress
        )
        for progress in filter(None, progress_reports):
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            batch_id = progress.batchId
            if num_dropped and batch_id > self._last_reported_batch.get(name, -1):
                self._last_reported_batch[name] = batch_id
                self.late_groups_dropped += num_dropped
                logger.warning(
                    "%s dropped %d late groups in batch %d", name, num_dropped, batch_id
                )


def create_scratch_job(spark: SparkSession, name: str, grain: str = "day") -> StreamJob:
    """Create a job in a new scratch folder for a single pass over a stored topic."""
    return StreamJob(
        spark, create_scratch_folder(spark, name), grain=grain, state_on_disk=False
    )


def get_stored_topic(
    data_dir: str, fleet: Fleet, *, at_once: bool = False
) -> FolderTopic:
    """Return a topic backed by a fleet's message table.

    The files are unordered, so order-dependent jobs must set `at_once` to read them in one batch.
    """
    path = input_path(data_dir, f"{fleet.name}_messages")
    return FolderTopic(path, bytes_per_batch=None if at_once else BYTES_PER_BATCH)
