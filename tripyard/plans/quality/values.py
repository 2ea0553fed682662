"""Row-level data quality checks on trip values."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_fleet_trips, input_path, read_input
from tripyard.fleets import DECLARED_KEY, FLEETS, ROUTE_COLUMNS
from tripyard.functions.columns import all_of, all_not_null, any_of
from tripyard.functions.money import cents, cents_to_dollars
from tripyard.operators.checks import (
    Check,
    accepted_values,
    non_negative,
    not_null,
    positive,
    run_checks,
)
from tripyard.operators.frames import union_by_name
from tripyard.operators.profile import profile_columns
from tripyard.session import map_concurrently
from tripyard.storage.table import Table, create_scratch_table

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def green_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column in the green trip files.

    This is the first check on newly delivered data, so types come from the files rather than the
    declared schema.
    """
    return profile_columns(spark.read.parquet(input_path(data_dir, "green_trips")))


def raw_trip_checks(payment_lookup: DataFrame) -> list[Check]:
    """Return the checks to run on each fleet's raw trips."""
    return [
        *map(not_null, ("vendor_id", "pickup_datetime", "dropoff_datetime")),
        *map(non_negative, ("fare_amount", "tip_amount", "total_amount")),
        *map(positive, ("trip_distance", "passenger_count")),
        accepted_values("store_and_fwd_flag", ("Y", "N")),
        accepted_values("payment_type", payment_lookup.select("payment_type_id")),
    ]


def raw_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared check on each fleet's raw trips, using one scan per fleet.

    The violation counts expose source data quality issues before staging masks them.
    """
    checks = raw_trip_checks(read_input(spark, data_dir, "payment_lookup"))
    results = union_by_name(
        run_checks(fleet.name, read_fleet_trips(spark, data_dir, fleet), checks)
        for fleet in FLEETS
    )
    return results.withColumnRenamed("table_name", "taxi_type")


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yellow trip totals against the sum of their charges, per file and vendor.

    A missing charge counts as zero, and trips without a total are skipped. Discrepancies
    concentrated in one vendor suggest a problem with its meters.
    """
    charge_sum = reduce(
        add, (F.coalesce(cents(charge), F.lit(0.0)) for charge in CHARGE_COLUMNS)
    )
    total = cents("total_amount")
    diffs = (
        read_input(spark, data_dir, "yellow_trips")
        .filter(total.isNotNull())
        .select("source_file", "vendor_id", F.round(total - charge_sum).alias("gap"))
    )
    violations = F.count_if(F.col("gap") != 0)
    return diffs.groupBy("source_file", "vendor_id").agg(
        F.count("*").alias("rows_checked"),
        violations.alias("violations"),
        cents_to_dollars(F.sum("gap")).alias("net_gap"),
        cents_to_dollars(F.max(F.abs("gap"))).alias("largest_gap"),
        (violations == 0).alias("passed"),
    )


def with_verdict(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `verdict`: the first validation rule a trip fails, or `clean`."""
    has_negative_value = any_of(
        F.col(name) < 0 for name in ("fare_amount", "total_amount", "trip_distance")
    )
    has_known_zones = all_of(
        F.col(name).isin(zones.select("location_id")) for name in ROUTE_COLUMNS
    )
    verdict = (
        F.when(~all_not_null(*DECLARED_KEY), "missing_key")
        .when(has_negative_value, "negative_value")
        .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), "ends_before_start")
        .when(has_known_zones, "clean")
        .otherwise("unknown_zone")
    )
    return trips.withColumn("verdict", verdict)


def split_trips(
    trips: DataFrame, zones: DataFrame, clean: Table, quarantine: Table
) -> None:
    """Overwrite `clean` with valid trips, and `quarantine` with invalid trips and their verdict."""
    validated = with_verdict(trips, zones)
    is_clean = F.col("verdict") == "clean"
    outputs = {
        clean: validated.filter(is_clean).drop("verdict"),
        quarantine: validated.filter(~is_clean),
    }
    map_concurrently(
        trips.sparkSession, lambda table: table.replace(outputs[table]), outputs
    )


def trip_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all trips into clean and quarantine tables, and count rows by file and verdict.

    Every trip is written to exactly one table, so a file's counts sum to its row count.
    """
    clean = create_scratch_table(spark, "clean-trips")
    quarantine = create_scratch_table(spark, "bad-trips")
    zones = read_input(spark, data_dir, "taxi_zones")
    split_trips(all_trips(spark, data_dir), zones, clean, quarantine)
    written_trips = union_by_name(
        [clean.read().withColumn("verdict", F.lit("clean")), quarantine.read()]
    )
    return written_trips.groupBy("taxi_type", "source_file", "verdict").agg(
        F.count("*").alias("row_count")
    )
