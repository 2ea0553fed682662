"""Message topics backed by Kafka or by a folder of Parquet files.

Both produce rows of `shard_id`, `msg_offset`, `arrived_at` and `payload`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripyard.dataset import MESSAGE_SCHEMA
from tripyard.functions.times import from_epoch_millis, utc_now
from tripyard.operators.frames import has_few_splits
from tripyard.session import core_count
from tripyard.storage import files
from tripyard.storage.table import Table

# Each micro-batch is cached in full, so a backlog above these limits is split across batches.
BYTES_PER_BATCH = 8 << 30
MESSAGES_PER_BATCH = 200_000_000

_KAFKA_SCHEME = "kafka://"

# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """An append-only log of messages."""

    def subscribe(
        self, spark: SparkSession, offsets_path: str | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame of messages, starting from the earliest offset.

        If `offsets_path` is given, skip messages already on the topic when the consumer first
        starts. The path must be unique to this consumer.
        """

    def publish(self, messages: DataFrame) -> None:
        """Publish the `payload` of each row as an unkeyed message."""


def create_file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int | None,
    bytes_per_batch: int | None,
) -> DataStreamReader:
    """Create a stream reader for new files of any age, overriding Spark's one-week `maxFileAge`."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with new messages appended as new files."""

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = BYTES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently on the topic as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(files.escape_glob(self.path))

    def subscribe(
        self, spark: SparkSession, offsets_path: str | None = None
    ) -> DataFrame:
        reader = create_file_stream_reader(
            spark, MESSAGE_SCHEMA, self.files_per_batch, self.bytes_per_batch
        )
        is_single_file = files.is_file(spark, self.path)
        folder, separator, name = files.escape_glob(self.path).rpartition("/")
        # The file stream source accepts a folder or a glob pattern, but not a plain file path.
        messages = reader.parquet(
            folder + separator + (f"{{{name}}}" if is_single_file else name)
        )
        if offsets_path is not None:
            joined = messages.join(
                self._backlog_ends(spark, offsets_path), "shard_id", "left"
            )
            messages = joined.filter("end IS NULL OR msg_offset > end").drop("end")
        if is_single_file and has_few_splits(self.read(spark)):
            return messages.repartition(core_count(spark), "shard_id", "msg_offset")
        return messages

    def _backlog_ends(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Return each shard's maximum offset, saved when the consumer first starts."""
        offsets_table = Table(spark, offsets_path)
        if not offsets_table.exists():
            shards = self.read(spark).groupBy("shard_id")
            offsets_table.replace(shards.agg(F.max("msg_offset").alias("end")))
        return offsets_table.read()

    def publish(self, messages: DataFrame) -> None:
        """Append messages, using the Spark partition ID as the shard ID to avoid a shuffle."""
        spark = messages.sparkSession
        next_offset = 0
        if files.find_any_entry(spark, self.path):
            next_offset = self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        messages.select(
            F.spark_partition_id().cast("bigint").alias("shard_id"),
            (row_index + next_offset).alias("msg_offset"),
            utc_now().alias("arrived_at"),
            "payload",
        ).write.parquet(self.path, mode="append")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, spark: SparkSession, offsets_path: str | None = None
    ) -> DataFrame:
        # The connector checkpoints its starting offsets, so nothing is written to `offsets_path`.
        starting_offsets = "earliest" if offsets_path is None else "latest"
        # Split the offsets into one range per core to spread skewed Kafka partitions across tasks.
        options = {
            "minPartitions": core_count(spark),
            "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
        }
        reader = spark.readStream.format("kafka").options(
            **options | self._connection()
        )
        return from_kafka_records(
            reader.load(subscribe=self.name, startingOffsets=starting_offsets)
        )

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(F.col("payload").alias("value")).write.format("kafka")
        writer.options(**self._connection()).save(topic=self.name)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def topic_at(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://<servers>/<name>`, or a `FolderTopic` otherwise."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, name = address.removeprefix(_KAFKA_SCHEME).split("/")
    return KafkaTopic(servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka connector to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("shard_id"),
        F.col("offset").alias("msg_offset"),
        from_epoch_millis(F.unix_millis("timestamp")).alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )
