"""Pipeline that loads monthly files through the raw and staging layers into the daily report."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import all_trips, read_input
from tripyard.fleets import TAXI_TYPES
from tripyard.functions.money import money_sum
from tripyard.functions.times import calendar_date
from tripyard.operators.checks import (
    CHECK_RESULT_SCHEMA,
    non_negative,
    report_checks,
    run_checks,
)
from tripyard.operators.frames import union_by_name
from tripyard.periods import Interval
from tripyard.plans.ingestion.lookups import PAYMENT_CHECKS
from tripyard.plans.ingestion.raw import (
    append_raw_trips,
    raw_layout,
    reload_raw_trips,
    with_common_times,
)
from tripyard.plans.warehouse.staging import (
    HISTORY_END,
    HISTORY_START,
    STAGING_CHECKS,
    check_staging,
    stage_trips,
    staging_layout,
)
from tripyard.session import create_local_dataframe, run_concurrently
from tripyard.sources.trip_files import MonthlyFile, TripArchive, TripSource
from tripyard.storage.scratch import materialize, create_scratch_folder
from tripyard.storage.strategies import refresh_interval
from tripyard.storage.table import Layout, Table

REPORT_CHECKS = (non_negative("total_trips"), non_negative("total_fare_amount"))


def summarize_days(staged: DataFrame) -> DataFrame:
    """Aggregate trips, fares and mean distance by pickup date, fleet and payment type."""
    pickup_date = calendar_date("pickup_datetime").alias("pickup_date")
    return staged.groupBy(pickup_date, "taxi_type", "payment_type_description").agg(
        F.count("*").alias("total_trips"),
        money_sum("fare_amount").alias("total_fare_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


@dataclass(frozen=True)
class RunReport:
    """A run's missing files and check results. Missing files and failed checks are non-fatal."""

    missing_files: list[MonthlyFile]
    checks: list[Row]

    def check_table(self, spark: SparkSession) -> DataFrame:
        """Return the data quality check results as a DataFrame."""
        return create_local_dataframe(spark, self.checks, CHECK_RESULT_SCHEMA)


class Warehouse:
    """The raw, staging and report tables in one folder, partitioned by `grain` of pickup time."""

    def __init__(self, spark: SparkSession, folder: str, grain: str = "month") -> None:
        self.spark = spark
        self.raw = Table(spark, f"{folder}/raw_trips", raw_layout(grain))
        self.payments = Table(spark, f"{folder}/payment_lookup")
        self.staging = Table(spark, f"{folder}/staging_trips", staging_layout(grain))
        self.report = Table(
            spark, f"{folder}/daily_report", Layout("pickup_date", "month")
        )

    def run(
        self,
        source: TripSource,
        payments: DataFrame,
        start: str | date,
        end: str | date,
        taxi_types: Iterable[str] = TAXI_TYPES,
        *,
        full_refresh: bool = False,
    ) -> RunReport:
        """Refresh all layers for pickups in [`start`, `end`).

        An incremental run appends the window's files to the raw table and overwrites only that
        window in staging and the report. It is safe to retry after a failure at any point: files
        loaded twice are deduplicated in staging. A full refresh rebuilds every table from all files.
        """
        window = Interval.of(start, end)
        missing_files, lookup_results = run_concurrently(
            self.spark,
            lambda: self._load_raw(source, taxi_types, window, full_refresh),
            lambda: self._load_payments(payments),
        )
        self._stage(window, full_refresh)
        staging_results, report_results = run_concurrently(
            self.spark,
            lambda: check_staging(self.staging, window),
            lambda: self._summarize(window, full_refresh),
        )
        return RunReport(
            missing_files, lookup_results + staging_results + report_results
        )

    def _load_raw(
        self,
        source: TripSource,
        taxi_types: Iterable[str],
        window: Interval,
        full_refresh: bool,
    ) -> list[MonthlyFile]:
        if not full_refresh:
            return append_raw_trips(source, self.raw, window, taxi_types)
        reload_raw_trips(source, self.raw, taxi_types)
        return []

    def _load_payments(self, payments: DataFrame) -> list[Row]:
        self.payments.replace(payments)
        return report_checks("payment_lookup", self.payments.read(), PAYMENT_CHECKS)

    def _stage(self, window: Interval, full_refresh: bool) -> None:
        trips = with_common_times(self.raw.read_during(window))
        staged = stage_trips(trips, self.payments.read(), window)
        if full_refresh:
            self.staging.replace(staged)
        else:
            refresh_interval(self.staging, staged, "pickup_datetime", window)

    def _summarize(self, window: Interval, full_refresh: bool) -> list[Row]:
        # The report has a daily grain, so partially covered days must be rebuilt in full.
        days = window.whole_days()
        staged = self.staging.read_during(days).filter(days.contains("pickup_datetime"))
        summary = summarize_days(staged)
        if full_refresh:
            self.report.replace(summary)
        else:
            refresh_interval(self.report, summary, "pickup_date", days)
        return report_checks("report", self.report.read(), REPORT_CHECKS)


def daily_trip_report(
    spark: SparkSession,
    data_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """Build the daily report by fleet and payment type with a full refresh of all layers.

    Duplicate trips are counted once. Refunds are included as negative fares; the report checks
    flag negative totals but do not remove them.
    """
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    payments = read_input(spark, data_dir, "payment_lookup")
    warehouse.run(TripArchive(spark, data_dir), payments, start, end, full_refresh=True)
    return warehouse.report.read()


def incremental_report_run(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Build the daily report quarter by quarter, then rerun Q1 to backfill its late-arriving trips.

    Each run sees only the files loaded so far, so trips that arrive in a later quarter are
    missing from every quarter except Q1.
    """
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    payments = read_input(spark, data_dir, "payment_lookup")
    bounds = [*(date(year, month, 1) for month in (1, 4, 7, 10)), date(year + 1, 1, 1)]
    quarters = list(pairwise(bounds))
    for start, end in [*quarters, quarters[0]]:
        warehouse.run(TripArchive(spark, data_dir), payments, start, end)
    return warehouse.report.read()


def layer_quality_checks(
    spark: SparkSession,
    data_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """Return the results of all data quality checks on the lookup, staging and report layers.

    The layers are computed directly from the input, so a batch can be validated before it is
    loaded into any warehouse table.
    """
    payments = read_input(spark, data_dir, "payment_lookup")
    staged = stage_trips(all_trips(spark, data_dir), payments, Interval.of(start, end))
    staged = materialize(staged, "staging")
    return union_by_name(
        [
            run_checks("payment_lookup", payments, PAYMENT_CHECKS),
            run_checks("staging", staged, STAGING_CHECKS),
            run_checks("report", summarize_days(staged), REPORT_CHECKS),
        ]
    )
