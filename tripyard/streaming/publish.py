"""Publishing stored trips as ride messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import read_input
from tripyard.fleets import GREEN, ROUTE_COLUMNS, YELLOW
from tripyard.functions.columns import all_not_null
from tripyard.functions.money import money_sum
from tripyard.functions.numbers import finite_or_null, whole_number
from tripyard.functions.times import epoch_millis, hour_start, time_text
from tripyard.operators.checks import CheckFailedError, not_null, require_checks
from tripyard.sources.topics import FolderTopic, Topic
from tripyard.storage.scratch import create_scratch_folder
from tripyard.storage.table import Table, create_scratch_table
from tripyard.streaming.job import create_scratch_job
from tripyard.streaming.messages import decode, encode, get_message_columns
from tripyard.streaming.windows import windowed

_REQUIRED_FOR_YELLOW = (YELLOW.pickup, *ROUTE_COLUMNS)

# Default values for missing fields in green messages.
GREEN_DEFAULTS = {
    "lpep_pickup_datetime": "NaT",
    "lpep_dropoff_datetime": "NaT",
    "pu_location_id": 0,
    "do_location_id": 0,
    "passenger_count": 1,
    "trip_distance": 0.0,
    "tip_amount": 0.0,
    "total_amount": 0.0,
}


def publish_yellow(
    trips: DataFrame, topic: Topic, quarantine: Table, *, strict: bool = False
) -> None:
    """Publish the yellow trips that have a pickup time and a route, and quarantine the rest.

    With `strict`, any incomplete trip fails the job before anything is published.
    """
    if strict:
        require_checks(
            "yellow_trips", trips, [not_null(name) for name in _REQUIRED_FOR_YELLOW]
        )
    is_complete = all_not_null(*_REQUIRED_FOR_YELLOW)
    quarantine.append(trips.filter(~is_complete))
    rides = trips.filter(is_complete).withColumns(
        {
            "trip_distance": finite_or_null("trip_distance"),
            "total_amount": finite_or_null("total_amount"),
            YELLOW.pickup: epoch_millis(YELLOW.pickup),
        }
    )
    topic.publish(encode(rides, YELLOW))


def publish_green(trips: DataFrame, topic: Topic) -> None:
    """Publish every green trip, replacing missing and invalid values with `GREEN_DEFAULTS`."""
    rides = trips.withColumns(
        {
            **{name: time_text(name) for name in (GREEN.pickup, GREEN.dropoff)},
            **{
                name: finite_or_null(name)
                for name in ("trip_distance", "tip_amount", "total_amount")
            },
            "passenger_count": whole_number("passenger_count"),
        }
    )
    topic.publish(encode(rides.fillna(GREEN_DEFAULTS), GREEN))


def publish_yellow_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow trips and return each payload with its decoded fields."""
    topic = FolderTopic(create_scratch_folder(spark, "yellow-topic"))
    trips = read_input(spark, data_dir, "yellow_trips")
    publish_yellow(trips, topic, create_scratch_table(spark, "unpublished"))
    rides = decode(topic.read(spark), YELLOW).select(
        "payload", *get_message_columns(YELLOW)
    )
    return rides.withColumnRenamed(YELLOW.pickup, "pickup_millis")


def publish_green_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green trips and return each payload with its decoded fields."""
    topic = FolderTopic(create_scratch_folder(spark, "green-topic"))
    publish_green(read_input(spark, data_dir, "green_trips"), topic)
    return decode(topic.read(spark), GREEN).select(
        "payload", *get_message_columns(GREEN)
    )


def replay_to_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the green trips through a topic, reconcile hourly tip totals, and rank the hours.

    Exercises the table-to-topic-to-table pipeline end to end, and fails if the streamed totals
    differ from a batch aggregation of the source trips.
    """
    trips = read_input(spark, data_dir, "green_trips")
    topic = FolderTopic(create_scratch_folder(spark, "green-topic"))
    publish_green(trips, topic)

    tip = F.coalesce(finite_or_null("tip_amount"), F.lit(GREEN_DEFAULTS["tip_amount"]))
    measures = [F.count("*").alias("num_trips"), money_sum(tip).alias("total_tip")]
    with create_scratch_job(spark, "replay", grain="year") as job:
        hourly_tips = windowed(job.rides(topic, GREEN), "1 hour", [], measures).drop(
            "window_end"
        )
        table = job.upsert("hourly_tips", hourly_tips, ["window_start"], "window_start")

    streamed_df = table.read()
    expected_df = (
        trips.filter(F.isnotnull(GREEN.pickup))
        .groupBy(hour_start(GREEN.pickup))
        .agg(*measures)
    )
    unmatched_df = (
        streamed_df.union(expected_df)
        .groupBy(*streamed_df.columns)
        .count()
        .filter(F.col("count") != 2)
    )
    if mismatch := unmatched_df.first():
        raise CheckFailedError(
            f"the streamed tips of {mismatch.window_start} differ from the trips"
        )
    # An unpartitioned window is safe here: there is one row per hour, regardless of ride volume.
    rank = F.rank().over(Window.orderBy(F.desc("total_tip")))
    return streamed_df.withColumn("tip_rank", rank.cast("bigint"))
