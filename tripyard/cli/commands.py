"""Jobs exposed as CLI commands.

Most are library functions exposed directly. Those defined here are thin wrappers that combine them.
"""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from tripyard import plans, streaming
from tripyard.fleets import TAXI_TYPES, YELLOW, Fleet
from tripyard.periods import Month
from tripyard.plans.api import books, deliveries, trip_feeds
from tripyard.plans.ingestion import changing_files, lake, lookups, typed_csv
from tripyard.plans.ingestion.monthly_load import MonthlyLoader
from tripyard.plans.warehouse.daily_report import Warehouse
from tripyard.sources.database import CHUNK_ROWS, get_session_database
from tripyard.sources.sql import run_sql
from tripyard.sources.topics import Topic
from tripyard.sources.trip_files import TripSource
from tripyard.storage.table import Table, read_rows
from tripyard.streaming import (
    closed_windows,
    competition,
    ingest,
    sessions,
    totals,
    windows,
)
from tripyard.streaming.job import StreamJob
from tripyard.streaming.publish import publish_green, publish_yellow


def load_month(
    spark: SparkSession,
    source: str,
    destination: str,
    taxi_type: str,
    month: Month,
    strict: bool = False,
) -> None:
    """Load a monthly CSV file into the fleet's table, skipping trips that already exist."""
    MonthlyLoader(spark, source, destination, strict).load_month(
        taxi_type, month.year, month.month
    )


def backfill(
    spark: SparkSession,
    source: str,
    destination: str,
    first: Month,
    last: Month,
    taxi_types: Sequence[str] = TAXI_TYPES,
    strict: bool = False,
) -> DataFrame:
    """Run a resumable CSV backfill for a range of months and return a row count reconciliation."""
    return MonthlyLoader(spark, source, destination, strict).backfill(
        taxi_types, first, last
    )


def load_database(source: DataFrame, table: str, chunk_rows: int = CHUNK_ROWS) -> None:
    """Recreate a table in the database at `spark.tripyard.jdbc.url`, and fill it in chunks."""
    get_session_database(source.sparkSession).replace_table(source, table, chunk_rows)


def refresh_warehouse(
    spark: SparkSession,
    source: TripSource,
    payments: DataFrame,
    folder: str,
    start: str,
    end: str,
    taxi_types: Sequence[str] = TAXI_TYPES,
    full_refresh: bool = False,
    grain: str = "month",
) -> DataFrame:
    """Refresh the raw, staging and report tables for a time window and return the check results."""
    warehouse = Warehouse(spark, folder, grain)
    result = warehouse.run(
        source, payments, start, end, taxi_types, full_refresh=full_refresh
    )
    return result.check_table(spark)


def publish(
    source: TripSource,
    fleet: Fleet,
    topic: Topic,
    quarantine: Table,
    strict: bool = False,
) -> None:
    """Publish a fleet's trips as ride messages, quarantining invalid yellow trips."""
    if fleet == YELLOW:
        publish_yellow(source.read(fleet), topic, quarantine, strict=strict)
    else:
        publish_green(source.read(fleet), topic)


def sql(
    spark: SparkSession,
    statement: str,
    tables: Sequence[str],
    parameters: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL statement over tables given as name=path, with parameters given as name=value."""
    table_paths, parameter_values = (
        dict(pair.split("=", 1) for pair in pairs) for pairs in (tables, parameters)
    )
    table_dfs = {name: read_rows(spark, path) for name, path in table_paths.items()}
    return run_sql(spark, statement, table_dfs, parameter_values)


def stream_job(
    spark: SparkSession,
    folder: str,
    continuous: bool = False,
    from_latest: bool = False,
    dead_letters: bool = True,
    grain: str | None = None,
    copy_to_database: bool = False,
) -> StreamJob:
    """Build a `StreamJob` from the options shared by all streaming commands."""
    return StreamJob(
        spark,
        folder,
        continuous=continuous,
        from_latest=from_latest,
        keeps_dead_letters=dead_letters,
        grain=grain,
        database=get_session_database(spark) if copy_to_database else None,
    )


def keep_revenue_in_database(job: StreamJob, topic: Topic, table: str) -> None:
    """Keep hourly revenue up to date in a table of the database at `spark.tripyard.jdbc.url`."""
    windows.keep_revenue_in_database(job, topic, get_session_database(job.spark), table)


BATCH_JOBS = (
    typed_csv.ingest_csv_months,
    load_month,
    backfill,
    lookups.load_zones,
    lookups.load_payment_types,
    load_database,
    lake.land_parquet,
    lake.land_csv_folder,
    changing_files.load_through_lake,
    changing_files.account_for_columns,
    refresh_warehouse,
    trip_feeds.load_trip_api,
    trip_feeds.load_trip_pages,
    books.load_book_api,
    books.load_books,
    deliveries.load_delivery,
    publish,
    closed_windows.dropped_rides,
    sql,
)

STREAMS = (
    ingest.copy_yellow_rides,
    ingest.copy_green_rides,
    ingest.copy_distinct_rides,
    ingest.ingest_landing_files,
    windows.keep_hourly_revenue,
    keep_revenue_in_database,
    totals.keep_bounded_hourly_revenue,
    windows.keep_five_minute_counts,
    windows.keep_hourly_tips,
    windows.keep_late_corrections,
    closed_windows.emit_closed_windows,
    windows.keep_borough_demand,
    windows.keep_distinct_routes,
    windows.keep_busiest_zones,
    sessions.keep_sessions,
    totals.keep_zone_status,
    totals.keep_lag_audit,
    competition.keep_competing_pickups,
)


def dataset_jobs() -> list[Callable]:
    """Discover public jobs whose first parameters are `spark` and `data_dir`, sorted by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    )
    jobs = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    return [jobs[name] for name in sorted(jobs)]
