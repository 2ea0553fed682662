"""Tests for streaming jobs across micro-batches, restarts and replays, using synthetic messages."""

import json
import os
import random
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    after,
    to_arrow_table,
    green_payload,
    collect_sorted,
    make_trip,
    write_tables,
    yellow_payload,
)
from tripyard.dataset import read_input
from tripyard.fleets import GREEN, YELLOW
from tripyard.operators.checks import CheckFailedError
from tripyard.session import create_local_dataframe
from tripyard.sources.database import get_session_database
from tripyard.sources.topics import FolderTopic, from_kafka_records
from tripyard.storage.table import Table
from tripyard.streaming import competition, ingest, publish, sessions, totals
from tripyard.streaming.closed_windows import dropped_rides, emit_closed_windows
from tripyard.streaming.job import StreamJob, get_stored_topic
from tripyard.streaming.messages import decode, is_canonical_ride


class StreamHarness:
    """Provides input tables, topics to populate batch by batch, and a working folder for a job."""

    def __init__(self, spark, folder):
        zones = [
            (1, "North", "Quay"),
            (2, "North", None),
            (3, None, "Hill"),
            (4, "South", "Mill"),
        ]
        self.spark = spark
        self.tables = write_tables(folder / "tables", {"taxi_zones": zones})
        self.folder = folder / "job"
        self.yellow, self.green = (
            get_stored_topic(self.tables, fleet) for fleet in (YELLOW, GREEN)
        )
        self.zones = read_input(spark, self.tables, "taxi_zones")
        self._offsets = count()

    def send(self, topic, *payloads, arrival=0):
        rows = [
            (offset % 2, offset, after(arrival), payload)
            for payload, offset in zip(payloads, self._offsets)
        ]
        pq.write_table(
            to_arrow_table("yellow_messages", rows),
            f"{topic.path}/{rows[0][1]}.parquet",
        )

    def job(self, **options):
        return StreamJob(self.spark, str(self.folder), **options)

    def forget_last_batch(self):
        """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
        for commits_dir in self.folder.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)


@pytest.fixture
def city(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_job_in_new_folder_is_not_treated_as_replay(city, tmp_path):
    database = get_session_database(city.spark)
    city.send(city.green, green_payload(0))
    for folder in ("first", "second"):
        with StreamJob(city.spark, str(tmp_path / folder), database=database) as job:
            ingest.copy_green_rides(job, city.green)
    assert database.read_table(city.spark, "green_rides").count() == 2


@pytest.mark.parametrize("city_wide", [True, False])
def test_late_ride_merges_sessions_spanning_multiple_days(city, city_wide):
    late_pickup = 2 * 86_400
    on_time_pickups = [
        second for second in range(0, 4 * 86_400, 300) if second != late_pickup
    ]
    for pickups in ([-86_400, *on_time_pickups], [late_pickup]):
        city.send(city.green, *map(green_payload, pickups))
        with city.job() as job:
            table = sessions.keep_sessions(job, city.green, city_wide=city_wide)
    assert collect_sorted(table.read()) == [
        (after(-86_400), after(-86_100), 1, 1),
        (after(0), after(4 * 86_400), 1, len(on_time_pickups) + 1),
    ]


def test_competing_pickups_are_matched_across_midnight(city):
    city.send(city.green, green_payload(86_399))
    for second in (86_099, 86_699):
        city.send(city.yellow, yellow_payload(second))
        with city.job() as job:
            table = competition.keep_competing_pickups(job, city.yellow, city.green)
    assert collect_sorted(table.read(), "yellow_pickups") == [(2,)]


def test_closed_window_is_emitted_once_and_late_rides_are_reported(city):
    emitted = []
    for seconds in ([10, 299, 304.999], [100, 305], [20, 301]):
        city.send(city.yellow, *map(yellow_payload, seconds))
        with city.job() as job:
            table = emit_closed_windows(job, city.yellow)
        emitted.append(collect_sorted(table.read()))
    assert emitted == [[], [(after(0), 1, 3)], [(after(0), 1, 3)]]
    assert job.late_groups_dropped == 1


def test_each_dropped_ride_is_counted_exactly_once_across_replays(city):
    batches = [
        [(10, 1), (610, 1), (905, 1)],
        [(20, 1), (20, 1), (30, None), (310, 2), (906, 1)],
        [(40, 1)],
    ]
    for rides in batches:
        city.send(city.yellow, *(yellow_payload(*ride) for ride in rides))
        with city.job() as job:
            emit_closed_windows(job, city.yellow)
        city.forget_last_batch()
    assert set(collect_sorted(dropped_rides(city.spark, job.folder))) == {
        (after(0), 1, 1, 3),
        (after(0), None, 0, 1),
        (after(300), 2, 0, 1),
    }


def test_state_partitions_are_independent_of_session_shuffle_partitions(city):
    city.send(city.yellow, yellow_payload(0))
    with city.job(state_partitions=3) as job:
        totals.keep_zone_status(job, city.yellow)
    assert (
        job.queries["zone_status"].lastProgress.stateOperators[0].numShufflePartitions
        == 3
    )
    assert city.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_from_latest_skips_initial_backlog_without_affecting_other_readers(
    city, tmp_path
):
    for amount in (1.0, 2.0, 3.0):
        city.send(city.yellow, yellow_payload(0, amount=amount))
        for path in Path(city.yellow.path).iterdir():
            os.utime(path, (0, 1e9 - amount * 30 * 86_400))
        with city.job(from_latest=True) as job:
            table = ingest.copy_yellow_rides(job, city.yellow)
    with StreamJob(city.spark, str(tmp_path / "other")) as other_job:
        all_rides = ingest.copy_yellow_rides(other_job, city.yellow)
    assert collect_sorted(table.read(), "total_amount") == [(2.0,), (3.0,)]
    assert all_rides.read().count() == 3


def test_totals_sink_counts_each_ride_exactly_once_after_crash(city):
    def crash(_):
        raise RuntimeError("lost power")

    city.send(city.yellow, yellow_payload(0), yellow_payload(0))
    with pytest.raises(StreamingQueryException, match="lost power"), city.job() as job:
        totals.RideTotalsSink(job).start(city.yellow, after_write=crash)
    assert not city.spark.streams.active

    city.send(
        city.yellow,
        yellow_payload(60, amount=None),
        yellow_payload(86_400, amount=None),
    )
    with city.job() as job:
        sink = totals.RideTotalsSink(job)
        sink.start(city.yellow)
    assert collect_sorted(sink.reconciliation()) == [
        (date(2025, 11, 10), 3, 20.0, 3),
        (date(2025, 11, 11), 1, None, 1),
    ]


def test_landing_files_insert_only_new_trips_regardless_of_mtime_and_column_naming(
    city, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    incomplete_fields = {"minutes": None, "trip_distance": float("nan")}
    trips_by_month = {
        "2025-01": [
            make_trip(),
            make_trip(),
            make_trip(**incomplete_fields),
            make_trip(vendor_id=None),
        ],
        "2025-09": [
            make_trip(fare_amount=1.0),
            make_trip(**incomplete_fields),
            make_trip(trip_distance=9.0),
        ],
    }
    for month, trips in trips_by_month.items():
        arrow_table = to_arrow_table("yellow_trips", trips).drop_columns("source_file")
        path = landing_dir / f"yellow_tripdata_{month}.parquet"
        is_second_file = month == "2025-09"
        pq.write_table(
            (
                arrow_table.rename_columns({"vendor_id": "VendorID"})
                if is_second_file
                else arrow_table
            ),
            path,
        )
        if is_second_file:
            os.utime(path, (0, path.stat().st_mtime - 8 * 86_400))
        with city.job() as job:
            table = ingest.ingest_landing_files(
                job, str(landing_dir), files_per_batch=1
            )
    assert collect_sorted(table.read(), "trip_distance", "source_file") == [
        (None, "yellow_tripdata_2025-01.parquet"),
        (2.5, "yellow_tripdata_2025-01.parquet"),
        (9.0, "yellow_tripdata_2025-09.parquet"),
    ]


def test_rows_from_landing_file_missing_key_column_are_quarantined(city, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    arrow_table = to_arrow_table(
        "yellow_trips", [make_trip(), make_trip(trip_distance=9.0)]
    )
    pq.write_table(
        arrow_table.drop_columns(["source_file", "vendor_id"]),
        landing_dir / "keyless.parquet",
    )
    with city.job() as job:
        table = ingest.ingest_landing_files(job, str(landing_dir))
    assert table.read().isEmpty()
    assert collect_sorted(
        job.table("unkeyed_trips").read(), "trip_distance", "source_file"
    ) == [
        (2.5, "keyless.parquet"),
        (9.0, "keyless.parquet"),
    ]


def test_publish_writes_all_payload_fields_and_quarantines_incomplete_trips(
    spark, tmp_path
):
    complete_trip = make_trip(
        pickup="1970-01-01 00:00:01.0019", total_amount=float("inf")
    )
    rows = [complete_trip, make_trip(do_location_id=None)]
    trips_df = read_input(
        spark, write_tables(tmp_path / "in", {"yellow_trips": rows}), "yellow_trips"
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine = Table(spark, tmp_path / "rejects")
    with pytest.raises(CheckFailedError, match="do_location_id"):
        publish.publish_yellow(trips_df, topic, quarantine, strict=True)
    assert not Path(topic.path).exists()

    for _ in range(2):
        publish.publish_yellow(trips_df, topic, quarantine)
    first, second = collect_sorted(topic.read(spark), "msg_offset", "payload")
    assert (first[0], second[0], quarantine.read().count()) == (0, 1, 2)
    assert json.loads(first[1]) == {
        "PULocationID": 1,
        "DOLocationID": 23,
        "trip_distance": 2.5,
        "total_amount": None,
        "tpep_pickup_datetime": 1001,
    }


@pytest.mark.parametrize("fleet", [YELLOW, GREEN], ids=lambda fleet: fleet.name)
def test_is_canonical_ride_matches_most_rides_and_no_invalid_payloads(
    spark, data_dir, fleet
):
    payloads_df = read_input(spark, data_dir, f"{fleet.name}_messages").select(
        "payload"
    )
    canonical_df = payloads_df.filter(is_canonical_ride(fleet))
    assert canonical_df.count() > 0.95 * payloads_df.count()

    valid_payload = canonical_df.first().payload
    mutated_rows = [
        (valid_payload[:index] + replacement + valid_payload[index + 1 :],)
        for index in range(len(valid_payload))
        for replacement in ("", "0", "3", "9", "9999", "-", ".", '"', " ", "}", "\n")
    ]
    matched_df = create_local_dataframe(spark, mutated_rows, "payload string").filter(
        is_canonical_ride(fleet)
    )
    assert collect_sorted(
        decode(canonical_df.union(matched_df), fleet).select("reason").distinct()
    ) == [(None,)]


def test_kafka_records_are_converted_to_messages(spark):
    record = (3, 17, datetime(2025, 11, 10, tzinfo=timezone.utc), "é".encode())
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = create_local_dataframe(spark, [record], schema)
    assert collect_sorted(from_kafka_records(records_df)) == [(3, 17, after(0), "é")]


def test_pre_epoch_ride_is_not_dropped_by_initial_watermark(city):
    pre_epoch_pickup = -100 * 365 * 86_400
    city.send(city.yellow, yellow_payload(pre_epoch_pickup), yellow_payload(0))
    with city.job() as job:
        table = emit_closed_windows(job, city.yellow)
    assert collect_sorted(table.read()) == [(after(pre_epoch_pickup), 1, 1)]


def test_bounded_revenue_updates_open_windows_evicts_closed_state_and_reports_drops(
    city,
):
    batches = [
        [(10, 1, 1.0), (3604, None, 2.0)],
        [(20, 1, 4.0), (3605, None, None)],
        [(30, 1, 8.0), (31, 1, 8.0), (40, 2, None), (3700, None, 16.0)],
    ]
    for rides in batches:
        city.send(city.yellow, *(yellow_payload(*ride) for ride in rides))
        with city.job() as job:
            table = totals.keep_bounded_hourly_revenue(job, city.yellow)
        city.forget_last_batch()
    assert collect_sorted(totals.build_bounded_revenue_report(table.read())) == [
        (after(0), 1, 2, 5.0, 2, 16.0),
        (after(0), 2, 0, None, 1, None),
        (after(3600), None, 3, 18.0, 0, None),
    ]
    assert (
        job.queries["bounded_revenue"].lastProgress.stateOperators[0].numRowsTotal == 1
    )


def test_object_detection_matches_strict_json_parser_on_mutated_payloads(spark):
    valid_payload = yellow_payload(0, note=[None, "null"])
    rng = random.Random(5)
    suffixes = [
        '],"x":[1',
        ',null],"x":[1',
        ",null]}",
        '],"values":[{}',
        '],"values":[null,{}',
        ",{}",
        " ",
    ]
    payloads = [
        prefix + suffix
        for prefix in (valid_payload, "{}", "null")
        for suffix in suffixes
    ]
    for index in rng.choices(range(len(valid_payload)), k=600):
        payloads.append(
            valid_payload[:index]
            + rng.choice(["", *suffixes, *'{}[],:"0 '])
            + valid_payload[index + 1 :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    for row in decode(
        create_local_dataframe(spark, zip(payloads), "payload string"), YELLOW
    ).collect():
        assert (row.reason != "not_object") == is_json_object(row.payload), row.payload
