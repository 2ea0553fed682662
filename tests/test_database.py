"""Tests for JDBC writes, using the in-memory database bundled with Spark."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import collect_sorted
from tripyard.session import create_local_dataframe
from tripyard.sources.database import Database, get_session_database

KEYS = ["hour", "place"]


@pytest.fixture
def database(spark):
    return get_session_database(spark)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(
        spark, rows, "hour int, place int, trips int"
    )


def test_load_is_retried_after_duplicate_task_commit(
    spark, database, frame, monkeypatch
):
    original_write, attempts = Database._write, []

    def duplicate_first_write(self, df, *args, **kwargs):
        original_write(self, df if attempts else df.union(df), *args, **kwargs)
        attempts.append(df)

    monkeypatch.setattr(Database, "_write", duplicate_first_write)
    database.replace_table(frame((1, 1, 1)), "retried")
    assert len(attempts) == 2
    assert collect_sorted(database.read_table(spark, "retried")) == [(1, 1, 1)]


def test_upsert_matches_null_keys_and_applies_deletes(spark, database, frame):
    initial_df = frame(
        (None, None, 1), (None, 1, 1), (1, None, 1), (1, 1, 1), (2, 1, 1)
    )
    database.upsert(initial_df, "upserted", KEYS)
    for _ in range(2):
        updates_df = frame((None, None, 2), (1, None, None), (3, 3, 3))
        database.upsert(
            updates_df, "upserted", KEYS, withdrawn=frame((2, 1, 0), (3, 3, 0))
        )
    assert collect_sorted(database.read_table(spark, "upserted")) == [
        (None, None, 2),
        (None, 1, 1),
        (1, None, None),
        (1, 1, 1),
        (3, 3, 3),
    ]


def test_upsert_matches_long_string_keys_without_truncation(spark, database):
    keys = ["", "k" * 5000, "k" * 5000 + "a", "k" * 5000 + "b"]
    for version, batch_keys in enumerate([keys, keys[::2]]):
        df = create_local_dataframe(
            spark, [(key, version) for key in batch_keys], "name string, version int"
        )
        database.upsert(df, "long_keys", ["name"])
    assert collect_sorted(database.read_table(spark, "long_keys")) == list(
        zip(keys, [1, 0, 1, 0])
    )


def test_failed_upsert_leaves_table_unchanged(spark, database, frame):
    database.upsert(frame((1, 1, 1)), "guarded", KEYS)
    overflow_df = create_local_dataframe(
        spark, [(1, 1, 2**40)], "hour int, place int, trips bigint"
    )
    with pytest.raises(Py4JJavaError, match="range"):
        database.upsert(overflow_df, "guarded", KEYS)
    assert collect_sorted(database.read_table(spark, "guarded")) == [(1, 1, 1)]


def test_append_once_is_idempotent_per_batch(spark, database, frame):
    for batch_id in (0, 1, 1):
        database.append_once(
            frame((1, 1, batch_id), (1, 1, batch_id)), "appended", f"it's {batch_id}"
        )
    assert collect_sorted(database.read_table(spark, "appended"), "trips") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]


def test_jdbc_config_is_read_from_session_and_required_on_cluster(spark, monkeypatch):
    configured_session = spark.newSession()
    # The JDBC URL and user are dummy values.
    configured_session.conf.set(
        "spark.tripyard.jdbc.url", "jdbc:example://nowhere/trips"
    )
    configured_session.conf.set("spark.tripyard.jdbc.user", "nobody")
    assert get_session_database(configured_session).properties == {"user": "nobody"}
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        get_session_database(spark)
