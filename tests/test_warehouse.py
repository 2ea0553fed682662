from datetime import date

import pytest

from tests.support import collect_sorted, make_trip, write_tables
from tripyard.dataset import read_fleet_trips, read_input
from tripyard.fleets import YELLOW
from tripyard.plans.warehouse import daily_report
from tripyard.plans.warehouse.corrections import merge_trip_files
from tripyard.plans.warehouse.daily_report import Warehouse
from tripyard.plans.warehouse.staging import (
    green_staging_literal,
    staging_trips_refresh,
)
from tripyard.sources.trip_files import TripArchive
from tripyard.storage.table import Layout, Table

PAYMENTS = [(1, "card"), (2, "cash")]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    yellow = [
        make_trip(pickup="2025-01-10 08:00"),
        make_trip(pickup="2025-01-10 20:00", fare_amount=-50.0),
        make_trip(pickup="2025-01-10 21:00", vendor_id=None),
        make_trip(pickup="2025-01-20 08:00", month="2025-02"),
        make_trip(pickup="2025-02-10 08:00"),
    ]
    green = [
        make_trip("green", "2025-02-10 08:00"),
        make_trip("green", "2025-03-01 00:00", month="2025-02"),
    ]
    rows_by_table = {
        "yellow_trips": yellow,
        "green_trips": green,
        "payment_lookup": PAYMENTS,
    }
    return write_tables(tmp_path_factory.mktemp("warehouse"), rows_by_table)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), grain="day")


@pytest.fixture
def run(spark, tables, warehouse):
    source = TripArchive(spark, tables)
    payments_df = read_input(spark, tables, "payment_lookup")
    return lambda start, end, **options: warehouse.run(
        source, payments_df, start, end, **options
    )


FULL_REPORT = [
    (date(2025, 1, 10), "yellow", "card", 2, -38.0, 2.5),
    (date(2025, 1, 20), "yellow", "card", 1, 12.0, 2.5),
    (date(2025, 2, 10), "green", "card", 1, 12.0, 2.5),
]


def test_failed_check_is_reported_without_dropping_rows(run, warehouse):
    result = run("2025-01-01", "2025-03-01", full_refresh=True)
    assert collect_sorted(warehouse.report.read()) == FULL_REPORT
    assert len(result.checks) == 7
    failed_columns = [check.column_name for check in result.checks if not check.passed]
    assert failed_columns == ["total_fare_amount"]


def test_incremental_runs_split_at_noon_match_full_refresh(run, warehouse):
    result = run("2025-01-01", "2025-01-10 12:00")
    assert [file.name() for file in result.missing_files] == [
        "green_tripdata_2025-01.parquet"
    ]
    assert collect_sorted(warehouse.report.read(), "total_trips") == [(1,)]
    run("2025-01-10 12:00", "2025-03-01")
    assert collect_sorted(warehouse.report.read()) == FULL_REPORT


def test_run_interrupted_after_raw_load_can_be_retried(run, warehouse, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(daily_report, "summarize_days", interrupt)
        run("2025-01-01", "2025-03-01")
    run("2025-01-01", "2025-03-01")
    assert warehouse.raw.read().count() == 14
    assert collect_sorted(warehouse.report.read()) == FULL_REPORT


def test_legacy_staging_uses_inclusive_end_and_joins_payments_on_vendor_id(
    spark, tables
):
    window = ("2025-02-01", "2025-03-01")
    current_df = staging_trips_refresh(spark, tables, *window)
    legacy_df = green_staging_literal(spark, tables, *window)
    assert collect_sorted(current_df, "payment_type_description") == [("card",)]
    assert collect_sorted(legacy_df, "payment_type_description") == [
        ("cash",),
        ("cash",),
    ]


def test_incremental_merge_quarantines_conflicts_and_is_idempotent(spark, tmp_path):
    rows = [
        *[make_trip(month="2025-01")] * 2,
        make_trip(month="2025-01", vendor_id=None),
        make_trip(month="2025-02", tip_amount=None),
        make_trip(month="2025-03", tip_amount=4.0),
        make_trip(month="2025-03", tip_amount=5.0),
    ]
    trips_df = read_fleet_trips(
        spark, write_tables(tmp_path / "in", {"yellow_trips": rows}), YELLOW
    )
    target = Table(spark, tmp_path / "trips", Layout("pickup_datetime", "month"))
    quarantine = Table(spark, tmp_path / "rejects", Layout("source_file"))
    for month in ("01", "02", "03", "03"):
        merge_trip_files(
            trips_df.filter(trips_df.source_file.contains(f"-{month}.")),
            target,
            quarantine,
        )

    assert collect_sorted(target.read(), "tip_amount", "first_file", "last_file") == [
        (None, "yellow_tripdata_2025-01.parquet", "yellow_tripdata_2025-02.parquet")
    ]
    assert collect_sorted(quarantine.read(), "tip_amount", "reason") == [
        (3.0, "null_key"),
        (4.0, "conflicting_values"),
        (5.0, "conflicting_values"),
    ]
