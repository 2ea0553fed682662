"""Apply corrections and late-arriving trips to existing tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_fleet_trips
from tripyard.fleets import DECLARED_KEY, STAGING_KEY, YELLOW
from tripyard.functions.columns import all_not_null, any_of
from tripyard.functions.times import calendar_date
from tripyard.operators.frames import with_finite
from tripyard.periods import Interval, merge_intervals
from tripyard.session import run_concurrently
from tripyard.storage.scratch import materialize
from tripyard.storage.strategies import delete_insert, upsert
from tripyard.storage.table import Layout, Table, create_scratch_table

MERGED_VALUES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


def split_off_latest_file(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `trips` into rows from earlier files and rows from the latest file, by file name."""
    latest_file = F.lit(trips.agg(F.max("source_file")).first()[0])
    return trips.filter(F.col("source_file") < latest_file), trips.filter(
        F.col("source_file") == latest_file
    )


def merge_trip_files(trips: DataFrame, target: Table, quarantine: Table) -> None:
    """Upsert trips on their declared key, as if merging one file at a time in name order.

    Rows with a null key column, or with conflicting values for one key within a file, cannot be
    merged unambiguously. They are written to `quarantine`, which is partitioned by `source_file`.
    """
    version_key = [*DECLARED_KEY, "source_file"]
    cleaned = with_finite(trips.select(*version_key, *MERGED_VALUES), *MERGED_VALUES)
    has_key = all_not_null(*DECLARED_KEY)
    values = F.struct(*MERGED_VALUES)
    versions = (
        cleaned.filter(has_key)
        .groupBy(*version_key)
        .agg(
            F.min(values).alias("values"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
    )
    versions = materialize(versions, "versions")

    def quarantine_rejected_rows() -> None:
        conflicts = materialize(
            versions.filter("conflicting").select(*version_key), "conflicts"
        )
        rejected = cleaned.filter(~has_key).unionByName(
            cleaned.join(conflicts, version_key, "left_semi")
        )
        reason = F.when(has_key, "conflicting_values").otherwise("null_key")
        batch_partitions = quarantine.partitions_of(versions)
        quarantine.overwrite_partitions(
            rejected.withColumn("reason", reason), batch_partitions
        )

    latest = (
        versions.filter(~F.col("conflicting"))
        .groupBy(*DECLARED_KEY)
        .agg(
            F.max_by("values", "source_file").alias("values"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
    )
    accepted = latest.select(*DECLARED_KEY, "values.*", "first_file", "last_file")
    run_concurrently(
        target.spark,
        quarantine_rejected_rows,
        lambda: upsert(target, accepted, DECLARED_KEY, _keep_first_file),
    )


def _keep_first_file(stored: Column, incoming: Column) -> dict[str, Column]:
    return {"first_file": F.least(stored["first_file"], incoming["first_file"])}


def trip_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier yellow trip files, then the latest, and return the merged trips.

    Vendors resend a trip to correct it. `first_file` is the file in which a trip first appeared,
    and `last_file` is the source of its current values.
    """
    target = create_scratch_table(
        spark, "merged-trips", Layout("pickup_datetime", "month")
    )
    quarantine = create_scratch_table(spark, "merge-rejects", Layout("source_file"))
    for batch in split_off_latest_file(read_fleet_trips(spark, data_dir, YELLOW)):
        merge_trip_files(batch, target, quarantine)
    return target.read()


def _prepare_count_keys(trips: DataFrame) -> DataFrame:
    keys = trips.filter(all_not_null("pickup_datetime", "vendor_id")).select(
        *STAGING_KEY
    )
    return with_finite(keys, "trip_distance").withColumn(
        "pickup_date", calendar_date("pickup_datetime")
    )


def _count_per_day(trip_keys: DataFrame) -> DataFrame:
    return (
        trip_keys.distinct()
        .groupBy("pickup_date")
        .agg(F.count("*").alias("total_trips"))
    )


def build_daily_counts(trips: DataFrame, report: Table) -> None:
    """Overwrite `report` with the distinct trip count per pickup date."""
    report.replace(_count_per_day(_prepare_count_keys(trips)))


def filter_to_affected_dates(trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Filter `trips` to the pickup dates in `new_trips`, using ranges for predicate pushdown."""
    days = (
        new_trips.select(calendar_date("pickup_datetime")).dropna().distinct().collect()
    )
    intervals = merge_intervals(Interval.of_days(day, day) for (day,) in days)
    return trips.filter(
        any_of(interval.contains("pickup_datetime") for interval in intervals)
    )


def repair_daily_counts(
    trips: DataFrame, new_trips: DataFrame, report: Table
) -> DataFrame:
    """Recompute counts for only the dates in `new_trips`. `trips` must include `new_trips`.

    Returns the affected dates with `trips_before`, which is 0 for dates new to the report.
    """
    new_counts = _count_per_day(
        _prepare_count_keys(
            filter_to_affected_dates(trips, _prepare_count_keys(new_trips))
        )
    )
    previous_counts = report.read().withColumnRenamed("total_trips", "trips_before")
    changes = new_counts.join(previous_counts, "pickup_date", "left").fillna(
        {"trips_before": 0}
    )
    changes = materialize(changes, "repairs")
    delete_insert(report, changes.drop("trips_before"), "pickup_date")
    return changes.drop("total_trips")


def late_trip_report_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily yellow trip counts before and after applying the latest file.

    A file can contain late-arriving trips for any earlier date. Only affected dates are recomputed,
    and `action` marks each date as `added`, `rebuilt` or `kept`. The result equals a full rebuild.
    """
    trips = read_fleet_trips(spark, data_dir, YELLOW)
    existing_trips, new_trips = split_off_latest_file(trips)
    report = create_scratch_table(spark, "daily-counts", Layout("pickup_date", "month"))
    build_daily_counts(existing_trips, report)
    repaired = repair_daily_counts(trips, new_trips, report)
    trips_before = F.col("trips_before")
    return (
        report.read()
        .join(repaired, "pickup_date", "left")
        .select(
            "pickup_date",
            F.coalesce(trips_before, "total_trips").alias("trips_before"),
            "total_trips",
            F.when(trips_before == 0, "added")
            .when(trips_before > 0, "rebuilt")
            .otherwise("kept")
            .alias("action"),
        )
    )
