"""Streaming ingestion of ride messages and landing-zone trip files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripyard.dataset import SCHEMAS
from tripyard.fleets import FLEETS, GREEN, ROUTE_COLUMNS, STAGING_KEY, YELLOW, Fleet
from tripyard.functions.columns import all_not_null
from tripyard.operators.frames import union_by_name, with_finite
from tripyard.sources.topics import Topic, create_file_stream_reader
from tripyard.storage import files
from tripyard.storage.table import Table
from tripyard.streaming.job import StreamJob, create_scratch_job, get_stored_topic
from tripyard.streaming.messages import get_message_columns


def copy_yellow_rides(job: StreamJob, topic: Topic) -> Table:
    """Append every well-formed yellow message to a table, with its pickup time as a timestamp."""
    rides = job.rides(topic, YELLOW, needs_pickup=False)
    columns = [*ROUTE_COLUMNS, "trip_distance", "total_amount", "pickup_datetime"]
    return job.append("yellow_rides", rides.select(*columns))


def copy_green_rides(job: StreamJob, topic: Topic) -> Table:
    """Append the eight fields of every well-formed green message to a table, unchanged."""
    rides = job.rides(topic, GREEN, needs_pickup=False)
    return job.append("green_rides", rides.select(*get_message_columns(GREEN)))


def copy_distinct_rides(job: StreamJob, topic: Topic) -> Table:
    """Append yellow rides to a table, deduplicated by exact payload."""
    rides = job.rides(topic, YELLOW)
    rides = rides.select("payload", "pickup_datetime", "pu_location_id", "total_amount")
    # All other columns derive from the payload, so the whole row can be the deduplication key.
    return job.append_unseen(
        "distinct_rides", rides, rides.columns, "pickup_datetime", "hour"
    )


def ingest_landing_files(
    job: StreamJob,
    inbox: str,
    fleet: Fleet = YELLOW,
    files_per_batch: int | None = None,
) -> Table:
    """Stream a fleet's Parquet files from a landing folder and append only new trips.

    Camel-case column names such as `VendorID` are also accepted. A missing `source_file` defaults
    to the input file name. Rows without a pickup time or vendor, including all rows of a file that
    lacks either column, are quarantined in the `unkeyed_trips` table.
    """
    schema = StructType.fromDDL(SCHEMAS[f"{fleet.name}_trips"])
    # Spark resolves file columns case-insensitively, so aliases only need the underscores removed.
    aliases = {
        field.name: field.name.replace("_", "") for field in schema if "_" in field.name
    }
    alias_fields = [
        StructField(alias, schema[name].dataType) for name, alias in aliases.items()
    ]
    reader = create_file_stream_reader(
        job.spark, StructType(schema.fields + alias_fields), files_per_batch, None
    )
    raw_df = reader.option("recursiveFileLookup", True).parquet(
        files.escape_glob(inbox)
    )
    raw_df = raw_df.withColumns(
        {name: F.coalesce(name, alias) for name, alias in aliases.items()}
    )
    source_file = F.coalesce(
        "source_file", files.extract_entry_name(job.spark, inbox)
    ).alias("source_file")
    trips = with_finite(
        fleet.to_common(raw_df).select(*STAGING_KEY, source_file), "trip_distance"
    )
    has_required_keys = all_not_null("pickup_datetime", "vendor_id")
    job.set_aside("unkeyed_trips", trips.filter(~has_required_keys))
    return job.append_unseen(
        "trips", trips.filter(has_required_keys), STAGING_KEY, "pickup_datetime", "day"
    )


def stream_yellow_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `copy_yellow_rides` on the stored yellow topic and return the result."""
    with create_scratch_job(spark, "yellow-rides") as job:
        table = copy_yellow_rides(job, get_stored_topic(data_dir, YELLOW))
    return table.read()


def stream_green_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `copy_green_rides` on the stored green topic and return the result."""
    with create_scratch_job(spark, "green-rides") as job:
        table = copy_green_rides(job, get_stored_topic(data_dir, GREEN))
    return table.read()


def stream_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides in the stored yellow topic, without duplicates from producer retries.

    Rides count as duplicates only if their payloads match exactly.
    """
    with create_scratch_job(spark, "distinct-rides") as job:
        table = copy_distinct_rides(job, get_stored_topic(data_dir, YELLOW))
    return table.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid messages from both stored topics, with their rejection reasons.

    Each row includes the payload, shard and offset so the message can be traced and replayed.
    """
    with create_scratch_job(spark, "dead-letters") as job:
        for fleet in FLEETS:
            job.rides(get_stored_topic(data_dir, fleet), fleet)
    return union_by_name(
        job.dead_letters(fleet).read().select(F.lit(fleet.name).alias("taxi_type"), "*")
        for fleet in FLEETS
    )
