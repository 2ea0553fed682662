from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import at, sort_rows, collect_sorted
from tripyard.periods import Interval
from tripyard.session import create_local_dataframe
from tripyard.storage import files, scratch, strategies
from tripyard.storage.strategies import (
    delete_insert,
    insert_new_rows,
    evolve_schema,
    refresh_interval,
    truncate_reload,
    upsert,
)
from tripyard.storage.table import Layout, Table
from tripyard.storage.views import save_view

SCHEMA = "time timestamp_ntz, note string"
JANUARY, MORNING, EVENING, MARCH = map(
    at, ("2025-01-10 08:00", "2025-02-10 08:00", "2025-02-10 20:00", "2025-03-10 08:00")
)
STORED_ROWS = [
    (None, "undated"),
    (JANUARY, "a"),
    (MORNING, "b"),
    (EVENING, "c"),
    (MARCH, "d"),
]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(params=[None, "month", "hour"])
def table(request, spark, tmp_path, frame):
    """Return a table containing `STORED_ROWS`, parametrized by partition layout."""
    seeded_table = Table(
        spark, tmp_path / "table", request.param and Layout("time", request.param)
    )
    seeded_table.replace(frame(*STORED_ROWS))
    return seeded_table


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(strategies, "MAX_BROADCAST_ROWS", 0)


def test_table_can_be_reopened_from_path_only(spark, table):
    reopened = Table(spark, table.path)
    assert reopened.layout == table.layout
    assert collect_sorted(reopened.read()) == STORED_ROWS


def test_create_if_absent_preserves_existing_table(spark, table, tmp_path):
    Table(spark, table.path).create_if_absent("other int")
    assert collect_sorted(table.read()) == STORED_ROWS
    new_table = Table(spark, tmp_path / "fresh", table.layout)
    new_table.create_if_absent(SCHEMA)
    assert new_table.read().columns == ["time", "note"] and new_table.read().isEmpty()


def test_append_keeps_duplicates_and_rejects_mismatched_columns(table, frame):
    table.append(frame((MARCH, "d")).select("note", "time"))
    assert collect_sorted(table.read()) == [*STORED_ROWS, (MARCH, "d")]
    with pytest.raises(ValueError, match="columns"):
        table.append(frame((MARCH, "e")).drop("note"))


def test_replace_overwrites_schema_and_preserves_unrelated_files(table, frame):
    unrelated_file = Path(table.path) / "notes.txt"
    unrelated_file.write_text("not ours")
    table.replace(frame((MARCH, "x")).withColumn("extra", F.lit(1)))
    assert collect_sorted(table.read()) == [(MARCH, "x", 1)]
    assert unrelated_file.exists()


def test_table_creation_does_not_overwrite_unrelated_files(spark, tmp_path, frame):
    unrelated_file = tmp_path / "data" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not ours")
    with pytest.raises(FileExistsError):
        Table(spark, tmp_path).replace(frame(*STORED_ROWS))
    assert unrelated_file.exists()


@pytest.mark.usefixtures("either_join")
def test_insert_new_rows_skips_existing_keys_and_keeps_duplicates_within_batch(
    table, frame
):
    april = at("2025-04-01")
    batch_df = frame(
        (JANUARY, "changed"), (None, "changed"), (april, "new"), (april, "new")
    )
    for _ in range(2):
        insert_new_rows(table, batch_df, ["time"])
    assert collect_sorted(table.read()) == [
        *STORED_ROWS,
        (april, "new"),
        (april, "new"),
    ]


def test_upsert_overwrites_even_with_null(table, frame):
    upsert(
        table,
        frame((MORNING, None), (None, "dated never"), (at("2026-01-01"), "e")),
        ["time"],
    )
    notes = [note for _, note in collect_sorted(table.read())]
    assert notes == ["dated never", "a", None, "c", "d", "e"]


def test_upsert_supports_custom_merge_function(table, frame):
    def concat_notes(existing, incoming):
        return {"note": F.concat(existing["note"], incoming["note"])}

    upsert(table, frame((MARCH, "+"), (at("2026-01-01"), "e")), ["time"], concat_notes)
    assert [note for _, note in collect_sorted(table.read())][-2:] == ["d+", "e"]


@pytest.mark.usefixtures("either_join")
def test_delete_insert_does_not_match_null_keys(table, frame):
    batch = [(None, "too"), (MORNING, "x"), (MORNING, "y")]
    delete_insert(table, frame(*batch), "time")
    assert collect_sorted(table.read()) == sort_rows(
        [*set(STORED_ROWS) - {(MORNING, "b")}, *batch]
    )


def test_upsert_rewrites_only_affected_partitions_and_cleans_up_staging(
    spark, tmp_path, frame
):
    table = Table(spark, tmp_path, Layout("time", "month"))
    table.replace(frame(*STORED_ROWS))
    files_before = set(tmp_path.rglob("*.parquet"))
    upsert(table, frame((MORNING, "x")), ["time"])
    changed_files = files_before.symmetric_difference(tmp_path.rglob("*.parquet"))
    assert {path.parent for path in changed_files} == {
        tmp_path / "data" / "part=2025-02"
    }


def test_partial_day_refresh_preserves_rows_outside_window(table, frame):
    window = Interval.of("2025-02-10 12:00", "2025-03-01")
    for _ in range(2):
        refresh_interval(table, frame((at("2025-02-20"), "x")), "time", window)
    assert [note for _, note in collect_sorted(table.read())] == [
        "undated",
        "a",
        "b",
        "x",
        "d",
    ]


def test_refresh_with_empty_input_clears_window(table, frame):
    refresh_interval(table, frame(), "time", Interval.of("2025-01-01", "2025-03-01"))
    assert collect_sorted(table.read()) == [(None, "undated"), (MARCH, "d")]


@pytest.mark.parametrize("stray", [MARCH, None])
def test_refresh_rejects_rows_outside_window(table, frame, stray):
    window = Interval.of("2025-02-01", "2025-03-01")
    with pytest.raises(Exception, match="lies outside"):
        refresh_interval(
            table, frame((MORNING, "x"), (stray, "y")).repartition(2), "time", window
        )
    assert collect_sorted(table.read()) == STORED_ROWS


def inject_failure_after(patch, target, name):
    original = getattr(target, name)

    def call_then_interrupt(*args):
        original(*args)
        raise KeyboardInterrupt

    patch.setattr(target, name, call_then_interrupt)


SWAP_STEPS = [(Table, "_note"), (Table, "_empty"), (files, "move_entries")]


def test_failed_replace_preserves_existing_rows_and_schema(spark, table):
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            table.read().withColumn("extra", F.raise_error("broken row").cast("int"))
        )
    assert (
        collect_sorted(table.read())
        == collect_sorted(Table(spark, table.path).read())
        == STORED_ROWS
    )


@pytest.mark.parametrize("step", SWAP_STEPS, ids=lambda step: step[1])
def test_interrupted_replace_appears_atomic_to_readers(
    spark, table, frame, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure_after(patch, *step)
        table.replace(frame((MARCH, "x")).withColumn("extra", F.lit(1)))
    reopened = Table(spark, table.path)
    assert collect_sorted(reopened.read()) == [(MARCH, "x", 1)]
    reopened.recover()
    assert collect_sorted(Table(spark, table.path).read()) == [(MARCH, "x", 1)]


def test_evolve_schema_adds_and_widens_columns_and_preserves_rows(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(
        create_local_dataframe(spark, [(1, 2, 3)], "a bigint, b bigint, c int")
    )
    evolve_schema(
        table,
        create_local_dataframe(
            spark, [], "new string, a double, b int, c string"
        ).schema,
    )
    assert (
        table.schema.simpleString() == "struct<a:double,b:bigint,c:string,new:string>"
    )
    assert collect_sorted(Table(spark, tmp_path).read()) == [(1.0, 2, "3", None)]


def test_materialize_deletes_superseded_scratch_folder(spark):
    first_df = scratch.materialize(spark.range(3), "superseded")
    second_df = scratch.materialize(
        first_df.filter("id > 0"), "superseded", superseding=first_df
    )
    assert second_df.count() == 2
    assert len(list(Path(scratch.get_shared_folder(spark)).glob("*superseded*"))) == 1


@pytest.mark.parametrize("step", SWAP_STEPS, ids=lambda step: step[1])
def test_interrupted_partition_swap_does_not_lose_data(
    spark, table, frame, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure_after(patch, *step)
        upsert(table, frame((MORNING, "x")), ["time"])

    reopened = Table(spark, table.path)
    assert [note for _, note in collect_sorted(reopened.read())] == [
        "undated",
        "a",
        "x",
        "c",
        "d",
    ]
    upsert(reopened, frame((MARCH, "y")), ["time"])
    parquet_df = spark.read.parquet(reopened.data_path)
    assert [note for _, note in collect_sorted(parquet_df, "time", "note")] == [
        "undated",
        "a",
        "x",
        "c",
        "y",
    ]


def test_append_ignores_uncommitted_output_from_killed_job(spark, tmp_path, frame):
    table = Table(spark, tmp_path)
    table.create_if_absent(SCHEMA)
    # A completed task's output is staged here until the job commits.
    frame((MARCH, "d")).write.parquet(
        f"{table.data_path}/_temporary/0/task_202501010000_0001_m_0"
    )
    insert_new_rows(table, frame((MARCH, "d")), ["time"])
    assert collect_sorted(table.read()) == [(MARCH, "d")]


def test_truncate_reload_preserves_schema(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.create_if_absent("people bigint, name string, absent double")
    for rows in ([("old", 1.0, 0)], [("new", 3.7, 0), ("odd", float("nan"), 0)]):
        truncate_reload(
            table,
            create_local_dataframe(
                spark, rows, "name string, people double, extra int"
            ),
        )
    assert collect_sorted(table.read()) == [(None, "odd", None), (3, "new", None)]


def test_view_includes_rows_appended_after_creation(spark, table, frame):
    assert (
        save_view("notes", "SELECT count(*) AS notes FROM {table}", table).first().notes
        == 5
    )
    table.append(frame((at("2030-01-01"), "later")))
    assert spark.table("notes").first().notes == 6


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert scratch.create_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_cluster_never_falls_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.tripyard.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_shared_folder(spark)
