"""Tests for the loaders, using small synthetic files that include malformed lines."""

import gzip
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    collect_sorted,
    make_trip,
    write_tables,
)
from tripyard.dataset import SCHEMAS
from tripyard.fleets import GREEN, YELLOW
from tripyard.operators.checks import CheckFailedError
from tripyard.periods import Interval, Month
from tripyard.plans.ingestion.changing_files import (
    account_for_columns,
    load_through_lake,
)
from tripyard.plans.ingestion.csv_formats import positional_format
from tripyard.plans.ingestion.duckdb_sql import YELLOW_FILE_TOTALS
from tripyard.plans.ingestion.lake import LandingError, land_parquet
from tripyard.plans.ingestion.lookups import load_payment_types, load_zones
from tripyard.plans.ingestion.monthly_load import MonthlyLoader
from tripyard.plans.ingestion.raw import append_raw_trips, raw_layout
from tripyard.plans.ingestion.repartition import yellow_repartition_write
from tripyard.plans.ingestion.typed_csv import index_valid_lines, ingest_csv_months
from tripyard.session import create_local_dataframe
from tripyard.sources.csv_files import CsvFolder, MalformedRecordsError, write_csv_parts
from tripyard.sources.trip_files import TripArchive, TripFolder
from tripyard.storage.table import Table


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, partition_spec=None: Table(
        spark, tmp_path / name, partition_spec
    )


def write_lines(path, *lines):
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def make_yellow_line(day, fare="12", route="1,23", people="1"):
    timestamps = f"2025-{day} 08:00:00,2025-{day} 08:10:00"
    return f"2,{timestamps},{people},2.5,1,N,{route},1,{fare},0,0.5,0,0,1,13.5,0"


def test_csv_ingest_maps_columns_by_header_and_indexes_valid_lines(spark, inbox, table):
    header = "fare_amount,VendorID,store_and_fwd_flag"
    lines = ["﻿" + header, "1.5,2.0, Y ", "", header, "free,two,N", '2,,"a,b"', "3,1"]
    write_lines(inbox / "green_tripdata_2025-01.csv", *lines)
    write_lines(inbox / "green_tripdata_2025-03.csv.gz", "VendorID,fare_amount", "7,9")
    trips, rejects = table("trips"), table("rejects")
    for _ in range(2):
        missing = ingest_csv_months(
            CsvFolder(spark, str(inbox)), 2025, [1, 2, 3], trips, rejects
        )

    assert [file.month for file in missing] == [Month(2025, 2)]
    columns = (
        "fare_amount",
        "row_index",
        "vendor_id",
        "store_and_fwd_flag",
        "tip_amount",
    )
    assert collect_sorted(trips.read(), *columns) == [
        (1.5, 0, 2, " Y ", None),
        (2.0, 1, None, "a,b", None),
        (9.0, 0, 7, None, None),
    ]
    assert collect_sorted(
        rejects.read(), "line_no", "line_text", "reason", "bad_column"
    ) == [
        (4, header, "repeated_header", None),
        (5, "free,two,N", "bad_value", "fare_amount"),
        (7, "3,1", "field_count", None),
    ]


@pytest.mark.parametrize(
    "lines, error, message",
    [
        (
            ["VendorID", "1", "two"],
            MalformedRecordsError,
            "line 3: bad_value in VendorID",
        ),
        (["VendorID,vendor_id", "1,1"], ValueError, "collide"),
    ],
)
def test_strict_csv_ingest_fails_before_writing(
    spark, inbox, table, lines, error, message
):
    write_lines(inbox / "green_tripdata_2025-01.csv", *lines)
    source = CsvFolder(spark, str(inbox))
    with pytest.raises(error, match=message):
        ingest_csv_months(
            source, 2025, [1], table("trips"), table("rejects"), strict=True
        )
    assert not table("trips").exists()


def test_line_numbers_are_preserved_across_input_splits(spark, inbox):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    write_lines(
        inbox / "a.csv", *(make_yellow_line("01-05", fare) for fare in range(1, 201))
    )
    lines = CsvFolder(small_split_session, str(inbox)).read(
        ["a.csv"], positional_format(YELLOW)
    )
    assert collect_sorted(lines, "line_no", "fare_amount") == [
        (n, float(n)) for n in range(2, 201)
    ]


@pytest.fixture
def loader(spark, inbox, tmp_path):
    """Return a loader for three monthly yellow files, where later files duplicate earlier trips."""
    first_line = make_yellow_line("01-05")
    lines_by_month = {
        "01": [first_line, first_line, make_yellow_line("01-06", people="3.0")],
        "02": [
            make_yellow_line("01-05", "12.00", route="12,3"),
            make_yellow_line("02-05"),
            "",
        ],
        "04": [
            make_yellow_line("02-05"),
            make_yellow_line("01-05", "13"),
            make_yellow_line("01-06"),
        ],
    }
    for month, lines in lines_by_month.items():
        write_lines(
            inbox / f"yellow_tripdata_2025-{month}.csv.gz", "any header", *lines
        )
    return MonthlyLoader(spark, str(inbox), str(tmp_path / "tables"))


BACKFILL_COUNTS = [
    ("yellow", "2025-01", "loaded", 1, 0, 2),
    ("yellow", "2025-02", "loaded", 1, 1, 1),
    ("yellow", "2025-03", "missing", 0, 0, 0),
    ("yellow", "2025-04", "loaded", 0, 1, 2),
]


def test_backfill_matches_incremental_loads_with_rerun(loader, tmp_path):
    assert (
        collect_sorted(loader.backfill(["yellow"], Month(2025, 1), Month(2025, 4)))
        == BACKFILL_COUNTS
    )
    incremental = replace(loader, destination=str(tmp_path / "one by one"))
    for month in (1, 2, 4, 2):
        incremental.load_month("yellow", 2025, month)
    assert collect_sorted(incremental.trips(YELLOW).read()) == collect_sorted(
        loader.trips(YELLOW).read()
    )
    reasons = collect_sorted(incremental.quarantine(YELLOW).read(), "reason")
    assert reasons == [("bad_value",), ("empty_line",)]


def test_backfill_resumes_when_interrupted_before_ledger_write(loader):
    loader.load_files(
        YELLOW, ["yellow_tripdata_2025-01.csv", "yellow_tripdata_2025-02.csv"]
    )
    assert (
        collect_sorted(loader.backfill(["yellow"], Month(2025, 1), Month(2025, 4)))
        == BACKFILL_COUNTS
    )
    assert loader.trips(YELLOW).read().count() == 5


def test_loader_can_drop_duplicates_and_avoid_route_collisions(loader):
    dedup_loader = replace(loader, drop_repeats=True, separator="|")
    counts = dedup_loader.backfill(["yellow"], Month(2025, 1), Month(2025, 2))
    assert collect_sorted(counts, "file_month", "skipped", "inserted") == [
        ("2025-01", 1, 1),
        ("2025-02", 0, 2),
    ]


def test_monthly_load_fails_on_missing_file_or_strict_mode_violation(loader):
    with pytest.raises(FileNotFoundError, match="2025-03"):
        loader.load_month("yellow", 2025, 3)
    with pytest.raises(MalformedRecordsError, match="passenger_count"):
        replace(loader, strict=True).load_month("yellow", 2025, 1)
    assert not loader.trips(YELLOW).exists()


def test_csv_parts_start_with_header_and_preserve_line_order(spark, tmp_path):
    texts = ["", " a ", '"open', "h", "é", "last"]
    rows = [("f", 10**power, text) for power, text in enumerate(texts)]
    lines = create_local_dataframe(spark, rows, SCHEMAS["csv_lines"])
    targets = create_local_dataframe(
        spark, [("f", "h", 1)], f"{SCHEMAS['csv_headers']}, month int"
    )
    write_csv_parts(
        lines.repartition(3), targets, str(tmp_path), ["month"], lines_per_part=4
    )
    parts = [
        gzip.decompress(path.read_bytes()).decode()
        for path in sorted(tmp_path.rglob("*.gz"))
    ]
    assert [part.split("\n")[:-1] for part in parts] == [
        ["h", *texts[:4]],
        ["h", *texts[4:]],
    ]


def test_load_zones_preserves_strings_and_indexes_by_id(inbox, table):
    lines = [
        "LocationID,Borough,Zone,service_zone",
        '9,NA," a, ""b"" ",007',
        '2,"",Écluse,1',
    ]
    write_lines(inbox / "zones.csv", *lines)
    load_zones(str(inbox / "zones.csv"), table("zones"))
    assert collect_sorted(table("zones").read()) == [
        (2, 0, None, "Écluse", "1"),
        (9, 1, "NA", ' a, "b" ', "007"),
    ]
    write_lines(inbox / "zones.csv", lines[0], "1.5,a,b,c")
    with pytest.raises(ValueError, match="double"):
        load_zones(str(inbox / "zones.csv"), table("zones"))


@pytest.mark.parametrize("bad_line", ["1,again", "3,", ",nameless"])
def test_invalid_payment_file_leaves_existing_lookup_unchanged(inbox, table, bad_line):
    path = inbox / "payments.csv"
    valid_lines = ["payment_type_id,payment_type_name", "1,card", '2,""']
    write_lines(path, *valid_lines)
    load_payment_types(str(path), table("payments"))
    write_lines(path, *valid_lines, bad_line)
    with pytest.raises(CheckFailedError):
        load_payment_types(str(path), table("payments"))
    assert collect_sorted(table("payments").read()) == [(1, "card"), (2, "")]


def test_raw_load_merges_schemas_and_reads_only_requested_months(spark, inbox, table):
    yellow = to_arrow_table("yellow_trips", [make_trip()]).drop_columns("source_file")
    green = to_arrow_table(
        "green_trips", [make_trip("green", passenger_count=1.5, trip_type=2.0)]
    )
    yellow = yellow.rename_columns({"vendor_id": "VendorID"})
    pq.write_table(yellow, inbox / "yellow_tripdata_2025-01.parquet")
    pq.write_table(green, inbox / "green_tripdata_2025-03.parquet")
    (inbox / "green_tripdata_2025-04.parquet").write_text("corrupted on purpose")
    source = TripFolder(spark, str(inbox))
    raw = table("raw", raw_layout())

    missing = append_raw_trips(source, raw, Interval.of("2025-01-15", "2025-03-10"))
    assert (
        len(append_raw_trips(source, raw, Interval.of("2024-01-01", "2024-02-01"))) == 2
    )
    with pytest.raises(Exception, match="(?i)parquet"):
        append_raw_trips(
            source, raw, Interval.of("2025-03-01", "2025-05-01"), ["green"]
        )

    missing_months = [(file.fleet, file.month.month) for file in missing]
    assert missing_months == [(YELLOW, 2), (YELLOW, 3), (GREEN, 1), (GREEN, 2)]
    assert collect_sorted(
        raw.read(), "source_file", "vendor_id", "passenger_count", "trip_type"
    ) == [
        ("green_tripdata_2025-03.parquet", 2, 1.5, 2.0),
        ("yellow_tripdata_2025-01.parquet", 2, 1.0, None),
    ]


class LossySource:
    """Source wrapper that simulates data loss, by default dropping one February trip.

    The first read is left intact because it provides the expected totals. The next
    `lossy_reads` reads lose data.
    """

    def __init__(
        self,
        archive,
        lossy_reads,
        inject_fault=lambda df: df.filter("fare_amount != 99"),
    ):
        self.damage = inject_fault
        self.archive = archive
        self.find = archive.find
        self.lossy_reads = lossy_reads
        self.requests = []

    def read_unchanged(self, fleet, file_names):
        self.requests.append(len(file_names))
        dfs = self.archive.read_unchanged(fleet, file_names)
        is_lossy = 1 < len(self.requests) <= 1 + self.lossy_reads
        return [*map(self.damage, dfs)] if is_lossy else dfs


def test_landing_retries_only_failed_month_up_to_max_attempts(spark, tmp_path):
    trips = [
        make_trip(),
        make_trip(month="2025-02"),
        make_trip(month="2025-02", fare_amount=99.0),
    ]
    archive = TripArchive(
        spark, write_tables(tmp_path / "tables", {"yellow_trips": trips})
    )
    lake = tmp_path / "lake"
    with pytest.raises(LandingError, match="3 attempts: yellow 2025-02$"):
        land_parquet(spark, LossySource(archive, 3), "yellow", 2025, str(lake))

    flaky_source = LossySource(archive, 2)
    statuses = land_parquet(spark, flaky_source, "yellow", 2025, str(lake))
    assert flaky_source.requests == [2, 2, 1, 1]
    assert collect_sorted(statuses)[1:3] == [
        ("yellow", "2025-02", "landed", 2, 2, 30.0),
        ("yellow", "2025-03", "missing", 0, 0, None),
    ]
    assert (lake / "taxi_type=yellow" / "year=2025" / "month=2").is_dir()


@pytest.mark.parametrize("files", [4, 7])
def test_repartition_writes_balanced_files_per_month(spark, data_dir, duck, files):
    monthly_stats = yellow_repartition_write(spark, data_dir, files)
    assert_matches_sql(
        monthly_stats.select(monthly_stats.columns[:3]), duck, YELLOW_FILE_TOTALS
    )
    for stats in monthly_stats.collect():
        assert stats.file_count == min(files, stats.row_count)
        assert stats.largest_file_rows - stats.smallest_file_rows <= max(
            10, stats.row_count / 100
        )


@pytest.fixture
def changing_files(spark, inbox):
    columns_by_month = {
        "01": {
            "VendorID": [1, 2],
            "passenger_count": [1, None],
            "unused": pa.nulls(2, pa.string()),
        },
        "03": {
            "passenger_count": [1.5, float("nan")],
            "vendor_id": [2, 2],
            "Airport_fee": [1.25, 0.0],
        },
    }
    for month, columns in columns_by_month.items():
        pq.write_table(
            pa.table(columns), inbox / f"yellow_tripdata_2025-{month}.parquet"
        )
    return TripFolder(spark, str(inbox))


def test_files_with_schema_drift_land_unchanged_and_evolve_raw_schema(
    spark, changing_files, tmp_path
):
    for start, end in (("2025-01-01", "2025-02-01"), ("2025-02-01", "2025-04-01")):
        missing = load_through_lake(
            spark, changing_files, start, end, str(tmp_path), ["yellow"]
        )
    assert [file.month for file in missing] == [Month(2025, 2)]
    march = pq.read_table(
        tmp_path / "lake/taxi_type=yellow/year=2025/month=3", partitioning=None
    )
    assert march.to_pylist()[0] == {
        "passenger_count": 1.5,
        "vendor_id": 2,
        "Airport_fee": 1.25,
    }
    assert [
        (row[1][-10:-8], *row[2:])
        for row in collect_sorted(account_for_columns(spark, str(tmp_path)))
    ] == [
        ("01", "airport_fee", None, "double", 2, 0, None),
        ("01", "passenger_count", "bigint", "double", 2, 1, 1.0),
        ("01", "unused", "string", "string", 2, 0, None),
        ("01", "vendor_id", "bigint", "bigint", 2, 2, 3.0),
        ("03", "airport_fee", "double", "double", 2, 2, 1.25),
        ("03", "passenger_count", "double", "double", 2, 2, 1.5),
        ("03", "unused", None, "string", 2, 0, None),
        ("03", "vendor_id", "bigint", "bigint", 2, 2, 4.0),
    ]


def test_undeclared_columns_are_loaded_into_warehouse(changing_files, table):
    raw = table("raw", raw_layout())
    append_raw_trips(changing_files, raw, Interval.of("2025-03-01", "2025-04-01"))
    assert collect_sorted(raw.read(), "passenger_count", "airport_fee")[0] == (
        1.5,
        1.25,
    )
    assert collect_sorted(changing_files.read(YELLOW), "airport_fee")[-1] == (1.25,)


def test_landing_fails_on_dropped_column_even_if_all_null(
    spark, changing_files, tmp_path
):
    lossy_source = LossySource(changing_files, 3, lambda df: df.drop("unused"))
    with pytest.raises(LandingError, match="yellow 2025-01$"):
        land_parquet(
            spark, lossy_source, "yellow", 2025, str(tmp_path / "lake"), attempts=1
        )


def test_late_arriving_trips_are_compacted_into_one_file_per_month(spark, inbox, table):
    (parts_dir := inbox / "yellow_tripdata_2025-03.parquet").mkdir()
    trips = [
        make_trip(pickup=f"2025-0{month}-05", month="2025-03") for month in (1, 2, 3)
    ]
    for part in range(8):
        pq.write_table(
            to_arrow_table("yellow_trips", trips), parts_dir / f"{part}.parquet"
        )
    raw = table("raw", raw_layout())
    append_raw_trips(
        TripFolder(spark, str(inbox)), raw, Interval.of("2025-03-01", "2025-04-01")
    )
    assert (
        raw.read().count() == 24
        and len(raw.read({"2025-01", "2025-02"}).inputFiles()) == 2
    )


def test_valid_lines_are_indexed_across_chunks_without_sort_or_shuffle(spark, inbox):
    lines = (make_yellow_line("01-05", n) if n % 700 else "junk" for n in range(2500))
    write_lines(inbox / "a.csv", "header", *lines)
    valid_df = index_valid_lines(
        CsvFolder(spark, str(inbox)).read(["a.csv"], positional_format(YELLOW))
    )
    assert "Sort" not in get_physical_plan(
        valid_df
    ) and ") Exchange" not in get_physical_plan(valid_df)
    assert collect_sorted(valid_df, "row_index", "fare_amount") == [
        *enumerate(n for n in range(2500) if n % 700)
    ]
