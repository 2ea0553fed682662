"""Match the two ride streams to count the yellow pickups near each green ride."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import GREEN, YELLOW, Fleet
from tripyard.functions.numbers import floor_divide
from tripyard.functions.times import epoch_seconds, add_seconds
from tripyard.operators.frames import union_by_name
from tripyard.operators.proximity import with_nearby_count
from tripyard.session import cached
from tripyard.sources.topics import Topic
from tripyard.storage.strategies import insert_new_rows, upsert
from tripyard.storage.table import Table
from tripyard.streaming.job import StreamJob, create_scratch_job, get_stored_topic

RADIUS_SECONDS = 300

_MESSAGE_KEY = ("msg_offset", "shard_id")
_PICKUP_COLUMNS = ("shard_id", "msg_offset", "pickup_datetime", "pu_location_id")
_RESULT_SCHEMA = """
    shard_id bigint, msg_offset bigint, pickup_datetime timestamp_ntz, pu_location_id bigint,
    yellow_pickups bigint"""


def keep_competing_pickups(job: StreamJob, yellow: Topic, green: Topic) -> Table:
    """Maintain each green ride's count of yellow pickups at its location within five minutes.

    A stream-stream join would emit every matching pair and, without a watermark, keep both streams
    in state. Instead, pickups are written to a table, and each micro-batch recomputes counts only
    for green rides in the buckets it may affect. A bucket covers one location and five minutes.
    """
    pickups_table = job.table("pickups", "pickup_datetime", "hour")
    result_table = job.table("competing_pickups", "pickup_datetime", "hour")
    result_table.create_if_absent(_RESULT_SCHEMA)

    def read_nearby_pickups(
        batch_df: DataFrame, fleet: Fleet, bucket_radius: int
    ) -> DataFrame:
        """Read a fleet's stored pickups within `bucket_radius` buckets of any pickup in the batch."""
        offsets = range(-bucket_radius, bucket_radius + 1)
        shifted_times = F.array(
            *(
                add_seconds("pickup_datetime", offset * RADIUS_SECONDS)
                for offset in offsets
            )
        )
        expanded_df = batch_df.select(
            "pu_location_id", F.explode(shifted_times).alias("pickup_datetime")
        )
        stored_df = pickups_table.read(pickups_table.partitions_of(expanded_df)).filter(
            F.col("taxi_type") == fleet.name
        )
        buckets_df = expanded_df.select(_zone_time_bucket().alias("cell")).distinct()
        return stored_df.join(
            buckets_df, _zone_time_bucket() == F.col("cell"), "left_semi"
        ).drop("taxi_type")

    def update_counts(batch_df: DataFrame, _: int) -> None:
        insert_new_rows(pickups_table, batch_df, ["taxi_type", *_MESSAGE_KEY])
        green_df = read_nearby_pickups(batch_df, GREEN, 1)
        yellow_df = read_nearby_pickups(batch_df, YELLOW, 2)
        counts_df = with_nearby_count(
            green_df,
            yellow_df,
            "yellow_pickups",
            "pu_location_id",
            "pickup_datetime",
            RADIUS_SECONDS,
        )
        with cached(counts_df):
            upsert(result_table, counts_df, _MESSAGE_KEY)
            job.copy_changes("competing_pickups", counts_df, _MESSAGE_KEY)

    all_pickups_df = union_by_name(
        job.rides(topic, fleet).select(
            F.lit(fleet.name).alias("taxi_type"), *_PICKUP_COLUMNS
        )
        for topic, fleet in ((yellow, YELLOW), (green, GREEN))
    )
    job.for_each_batch("competing_pickups", all_pickups_df, update_counts)
    return result_table


def _zone_time_bucket() -> Column:
    time_bucket = floor_divide(epoch_seconds("pickup_datetime"), RADIUS_SECONDS)
    return F.struct("pu_location_id", time_bucket.alias("slot"))


def stream_competing_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored topics and return each green ride with its count of nearby yellow pickups."""
    with create_scratch_job(spark, "competing-pickups") as job:
        table = keep_competing_pickups(
            job, get_stored_topic(data_dir, YELLOW), get_stored_topic(data_dir, GREEN)
        )
    return table.read()
