"""End-to-end CLI tests using synthetic files and mock API responses."""

import gzip
import json
import shlex

import pyarrow.parquet as pq
import pytest

from tests.support import to_arrow_table, at, collect_sorted, make_trip
from tripyard.cli.commands import BATCH_JOBS, STREAMS, dataset_jobs
from tripyard.cli.main import build_parser, main
from tripyard.plans.api.trip_feeds import FailedFeedError
from tripyard.sources.database import get_session_database
from tripyard.sources.topics import KafkaTopic
from tripyard.storage.table import read_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        shlex.split(command.replace("@", f"{tmp_path}/")), spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted(
        read_rows(spark, str(tmp_path / name)), *columns
    )


@pytest.fixture
def inbox(tmp_path):
    """Write one month of green trips as Parquet and CSV, plus the payment type lookup."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    trips = to_arrow_table(
        "green_trips",
        [make_trip("green"), make_trip("green"), make_trip("green", minutes=5)],
    )
    pq.write_table(trips, source_dir / "green_tripdata_2025-01.parquet")
    line = "2,2025-01-09 02:30:00,2025-01-09 02:40:00,N,1,7,8,1,1.5,9,0,0.5,0,0,,1,10.5,1,1,0"
    (source_dir / "green_tripdata_2025-01.csv.gz").write_bytes(
        gzip.compress(f"h\n{line}\nx".encode())
    )
    (source_dir / "payments.csv").write_text(
        "payment_type_id,payment_type_name\n1,card\n"
    )
    return source_dir


def test_every_command_has_help(capsys):
    parser = build_parser()
    for group, jobs in (
        ([], BATCH_JOBS),
        (["stream"], STREAMS),
        (["run"], dataset_jobs()),
    ):
        for command in [[], *([job.__name__.replace("_", "-")] for job in jobs)]:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*group, *command, "--help"])
    assert "--full-refresh" in capsys.readouterr().out


def test_topic_option_accepts_kafka_uri():
    command = "stream keep-hourly-tips --topic kafka://a:9092,b:9092/rides --folder x"
    assert build_parser().parse_args(command.split()).topic == KafkaTopic(
        "a:9092,b:9092", "rides"
    )


def test_report_accepts_parameters_as_cli_options(run, stored, given_tables):
    run(
        f"run longest-trips --data-dir {given_tables}/sf0.001 --top 3 --output @longest"
    )
    assert len(stored("longest")) == 3


def test_source_files_load_into_report_and_database(spark, run, inbox, capsys):
    run("load-payment-types --csv-path @inbox/payments.csv --target @payments")
    filter_args = "--start 2025-01-01 --end 2025-02-01 --taxi-types green"
    run(
        f"refresh-warehouse --source @inbox --payments @payments --folder @layers {filter_args}"
    )
    assert capsys.readouterr().out.count("true") == 7

    statement = "'SELECT sum(total_trips) * :factor AS scaled FROM report'"
    run(
        f"sql --statement {statement} --tables report=@layers/daily_report --parameters factor=111"
    )
    assert "222" in capsys.readouterr().out

    run(
        "load-database --source @layers/daily_report --table report_copy --chunk-rows 1"
    )
    loaded_df = get_session_database(spark).read_table(spark, "report_copy")
    assert collect_sorted(loaded_df, "total_trips") == [(2,)]


def test_csv_files_are_backfilled_and_landed(run, stored, inbox):
    month_args = "--first 2025-01 --last 2025-02 --taxi-types green"
    run(f"backfill --source @inbox --destination @tables {month_args} --output @counts")
    counts = stored("counts", "status", "rejected", "inserted")
    assert counts == [("loaded", 1, 1), ("missing", 0, 0)]
    year_args = "--taxi-type green --year 2025"
    run(
        f"land-csv-folder --source @inbox {year_args} --destination @lake --output @landed"
    )
    assert stored("landed", "file_month", "landed_lines")[:2] == [
        ("2025-01", 2),
        ("2025-02", 0),
    ]


@pytest.mark.parametrize(
    "command",
    [
        "ingest-csv-months --source @inbx --year 2025 --months 1 --target @out --quarantine @bad",
        "ingest-csv-months --source @inbox --year 2052 --months 1 --target @out --quarantine @bad",
        "land-parquet --source @inbx --taxi-type green --year 2025 --destination @out",
    ],
)
def test_missing_source_raises_without_writing_output(run, inbox, tmp_path, command):
    with pytest.raises(FileNotFoundError):
        run(command)
    assert not (tmp_path / "out").exists()


def test_published_trips_are_streamed_into_hourly_tips(run, stored, inbox):
    run("publish --source @inbox --fleet green --topic @topic --quarantine @rejects")
    run(
        "stream keep-hourly-tips --topic @topic --folder @job --lateness '1 day' --no-dead-letters"
    )
    assert stored("job/hourly_tips") == [(at("2025-01-15 08:00"), 1, 9.0)]


def test_failed_trip_api_pagination_preserves_existing_table(run, stored, tmp_path):
    for page in range(1, 5):
        (tmp_path / f"page-{page}").write_text(
            json.dumps([{"VendorID": 7}] if page == 1 else [])
        )
    run("load-trip-api --url file://@page-{page} --destination @api")
    (tmp_path / "page-2").write_text("<html>")
    with pytest.raises(FailedFeedError, match="page 2"):
        run("load-trip-api --url file://@page-{page} --destination @api")
    assert stored("api/trips", "vendor_id") == [(7,)]
    assert stored("api/load_history", "status") == [("completed",), ("failed",)]


def test_missing_book_api_page_preserves_existing_tables(run, stored, tmp_path):
    page = {"numFound": 1, "docs": [{"key": "a", "ia": ["x"]}]}
    (tmp_path / "owls-0").write_text(json.dumps(page))
    command = (
        "load-book-api --url file://@{query}-{offset} --destination @api --searches"
    )
    run(f"{command} owls")
    with pytest.raises(ConnectionError, match="bats"):
        run(f"{command} bats")
    assert stored("api/books__ia", "value") == [("x",)]
