"""Running totals of the yellow ride stream: per location, hour, day and shard."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import ROUTE_COLUMNS, YELLOW
from tripyard.functions.money import cents, cents_to_dollars, money_sum
from tripyard.functions.times import calendar_date, hour_start
from tripyard.operators.frames import join_null_safe, union_by_name
from tripyard.operators.running import with_running_max
from tripyard.sources.topics import Topic
from tripyard.storage.strategies import upsert
from tripyard.storage.table import Layout, Table
from tripyard.streaming.job import StreamJob, create_scratch_job, get_stored_topic
from tripyard.streaming.windows import ALLOWANCE_SECONDS, WINDOW_KEY, windowed

_OFFSETS_PER_CHUNK = 20_000

_DAILY_SCHEMA = (
    "pickup_date date, num_trips bigint, revenue_cents double, batch_id bigint"
)
_MEASURES = ("trips", "amounts", "cents")
_BOUNDED_SCHEMA = """
    window_start timestamp_ntz, pu_location_id bigint, all_trips bigint, all_amounts bigint,
    all_cents double, kept_trips bigint, kept_amounts bigint, kept_cents double, batch_id bigint"""
_LAG_SCHEMA = """
    shard_id bigint, rides bigint, out_of_order bigint, late bigint, max_lag_millis bigint,
    newest_millis bigint, batch_id bigint"""


def upsert_totals(
    table: Table,
    increments: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    *,
    maxima: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> None:
    """Add a batch's increments to the stored totals.

    Columns in `maxima` keep the greater value, and columns in `latest` take the incoming value.
    Each row stores the last batch ID applied to it, so a replayed batch is not counted twice.
    """

    def merge(stored: Column, incoming: Column) -> dict[str, Column]:
        def merge_column(name: str) -> Column:
            old, new = stored[name], incoming[name]
            merged = (
                new
                if name in latest
                else F.greatest(old, new) if name in maxima else old + new
            )
            is_replay = stored["batch_id"] >= batch_id
            return F.when(is_replay, old).otherwise(F.coalesce(merged, old, new))

        return {
            name: merge_column(name) for name in increments.columns if name not in keys
        }

    upsert(
        table,
        increments.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        keys,
        merge,
    )


def keep_bounded_hourly_revenue(
    job: StreamJob, topic: Topic, lateness: str = f"{ALLOWANCE_SECONDS} seconds"
) -> Table:
    """Maintain watermarked hourly revenue alongside the totals of all received rides.

    State holds only the open hourly windows. Spark does not report which rides the watermark
    drops, so each batch also includes the raw rides, which bypass the state store and are summed
    in the table. `build_bounded_revenue_report` computes the difference.
    """

    def build_measures(prefix: str) -> list[Column]:
        agg_exprs = F.count("*"), F.count("total_amount"), F.sum(cents("total_amount"))
        return [
            expr.alias(f"{prefix}_{name}")
            for expr, name in zip(agg_exprs, _MEASURES, strict=True)
        ]

    table = job.table("bounded_revenue", "window_start")
    table.create_if_absent(_BOUNDED_SCHEMA)
    rides = job.rides(topic, YELLOW)
    watermarked_df = windowed(
        rides, "1 hour", ["pu_location_id"], build_measures("kept"), lateness=lateness
    )
    window_start = hour_start("pickup_datetime").alias("window_start")
    kept_columns = [f"kept_{name}" for name in _MEASURES]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_totals = (
            batch_df.filter("kept_trips IS NULL")
            .groupBy(*WINDOW_KEY)
            .agg(*build_measures("all"))
        )
        kept_totals = batch_df.filter("kept_trips IS NOT NULL").select(
            *WINDOW_KEY, *kept_columns
        )
        updates = join_null_safe(received_totals, kept_totals, WINDOW_KEY, "left")
        upsert_totals(table, updates, WINDOW_KEY, batch_id, latest=kept_columns)

    combined_df = union_by_name(
        [watermarked_df, rides.select(window_start, "pu_location_id", "total_amount")]
    )
    job.for_each_batch("bounded_revenue", combined_df, write_batch, "update")
    return table


def build_bounded_revenue_report(totals: DataFrame) -> DataFrame:
    """Return retained and dropped trips and revenue from `keep_bounded_hourly_revenue` output."""
    dropped_cents = F.col("all_cents") - F.coalesce("kept_cents", F.lit(0.0))
    has_dropped_amounts = F.col("all_amounts") > F.coalesce("kept_amounts", F.lit(0))
    return totals.fillna({"kept_trips": 0}).select(
        *WINDOW_KEY,
        F.col("kept_trips").alias("num_trips"),
        cents_to_dollars("kept_cents").alias("total_revenue"),
        (F.col("all_trips") - F.col("kept_trips")).alias("dropped_trips"),
        F.when(has_dropped_amounts, cents_to_dollars(dropped_cents)).alias(
            "dropped_revenue"
        ),
    )


def keep_zone_status(job: StreamJob, topic: Topic) -> Table:
    """Maintain running totals and the most recent ride for each pickup location."""
    ordering_key = F.struct("pickup_datetime", "shard_id", "msg_offset")
    last_ride = F.struct(
        F.col("pickup_datetime").alias("last_pickup"),
        F.col("do_location_id").alias("last_do_location_id"),
        F.col("total_amount").alias("last_total_amount"),
    )
    status_df = (
        job.rides(topic, YELLOW)
        .groupBy("pu_location_id")
        .agg(
            F.count("*").alias("num_trips"),
            money_sum("total_amount").alias("total_revenue"),
            F.max_by(last_ride, ordering_key).alias("last"),
        )
    )
    return job.upsert(
        "zone_status", status_df.select("*", "last.*").drop("last"), ["pu_location_id"]
    )


class RideTotalsSink:
    """A sink that keeps yellow rides and their daily totals consistent, even after a crash."""

    def __init__(self, job: StreamJob) -> None:
        self.job = job
        self.rides = Table(
            job.spark, job.table("ledger_rides").path, Layout("batch_id")
        )
        self.totals = job.table("ledger_totals")

    def start(
        self, topic: Topic, after_write: Callable[[int], None] | None = None
    ) -> None:
        """Start the streaming query that writes both tables.

        `after_write` is called with the batch ID after both writes and before Spark commits the
        batch. If it raises, or the job crashes at that point, the batch is replayed on restart.
        """
        rides = self.job.rides(topic, YELLOW).select(
            "shard_id",
            "msg_offset",
            "pickup_datetime",
            *ROUTE_COLUMNS,
            "trip_distance",
            "total_amount",
        )
        self.rides.create_if_absent(f"{rides.schema.toDDL()}, batch_id bigint")
        self.totals.create_if_absent(_DAILY_SCHEMA)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            rides_with_batch_id = batch_df.withColumn("batch_id", F.lit(batch_id))
            self.rides.overwrite_partitions(
                rides_with_batch_id, [str(batch_id)], clustered=True
            )
            increments = batch_df.groupBy(
                calendar_date("pickup_datetime").alias("pickup_date")
            ).agg(
                F.count("*").alias("num_trips"),
                F.sum(cents("total_amount")).alias("revenue_cents"),
            )
            upsert_totals(self.totals, increments, ["pickup_date"], batch_id)
            self.job.copy_changes("ledger_totals", self.totals.read(), ["pickup_date"])
            if after_write:
                after_write(batch_id)

        self.job.for_each_batch("ledger", rides, write_batch)

    def reconciliation(self) -> DataFrame:
        """Return each day's running totals alongside its stored ride count."""
        pickup_date = calendar_date("pickup_datetime").alias("pickup_date")
        stored_counts = (
            self.rides.read()
            .groupBy(pickup_date)
            .agg(F.count("*").alias("stored_rides"))
        )
        revenue = cents_to_dollars("revenue_cents").alias("total_revenue")
        joined_df = self.totals.read().join(stored_counts, "pickup_date", "full")
        return joined_df.select("pickup_date", "num_trips", revenue, "stored_rides")


def keep_lag_audit(job: StreamJob, topic: Topic) -> Table:
    """Maintain per-shard event-time lag metrics, relative to the latest pickup seen in the shard.

    Each shard is delivered in order, so that latest pickup is the only state needed from earlier
    batches. Within a batch, the running maximum is computed in chunks to parallelize skewed shards.
    """
    audit_table = job.table("shard_lag")
    audit_table.create_if_absent(_LAG_SCHEMA)
    pickup_millis = F.col(YELLOW.pickup)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        chunk = F.floor(F.col("msg_offset") / _OFFSETS_PER_CHUNK)
        running_max_df = with_running_max(
            batch_df,
            "newest",
            pickup_millis,
            by=["shard_id"],
            order="msg_offset",
            chunk=chunk,
        )
        previous_max_df = audit_table.read().select("shard_id", "newest_millis")
        lag_millis = F.greatest("newest", "newest_millis") - pickup_millis
        increments = (
            running_max_df.join(previous_max_df, "shard_id", "left")
            .groupBy("shard_id")
            .agg(
                F.count("*").alias("rides"),
                F.count_if(lag_millis > 0).alias("out_of_order"),
                F.count_if(lag_millis > ALLOWANCE_SECONDS * 1000).alias("late"),
                F.max(lag_millis).alias("max_lag_millis"),
                F.max(pickup_millis).alias("newest_millis"),
            )
        )
        max_columns = ["max_lag_millis", "newest_millis"]
        upsert_totals(
            audit_table, increments, ["shard_id"], batch_id, maxima=max_columns
        )
        job.copy_changes("shard_lag", audit_table.read(), ["shard_id"])

    rides = job.rides(topic, YELLOW).select("shard_id", "msg_offset", pickup_millis)
    job.for_each_batch("shard_lag", rides, write_batch)
    return audit_table


def stream_zone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup location's totals and most recent ride from the stored yellow topic."""
    with create_scratch_job(spark, "zone-status") as job:
        table = keep_zone_status(job, get_stored_topic(data_dir, YELLOW))
    return table.read()


def stream_out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order counts, late counts and maximum lag per shard of the stored yellow topic.

    Use these metrics to choose the watermark delay for this topic.
    """
    with create_scratch_job(spark, "shard-lag") as job:
        table = keep_lag_audit(job, get_stored_topic(data_dir, YELLOW, at_once=True))
    return table.read().drop("newest_millis", "batch_id")
