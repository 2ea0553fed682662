"""Helpers for building test data and comparing results."""

import json
import math
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tripyard.dataset import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONDAY = datetime(2025, 11, 10)


def at(text):
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def after(seconds):
    """Return the timestamp `seconds` after the start of `MONDAY`."""
    return MONDAY + timedelta(seconds=seconds)


def make_trip(
    fleet="yellow", pickup="2025-01-15 08:00:00", minutes=10, month=None, **overrides
):
    """Build a trip record with optional column overrides. The file month defaults to the pickup month."""
    prefix = {"yellow": "tpep", "green": "lpep"}[fleet]
    start = at(pickup)
    end = start + timedelta(minutes=minutes) if start and minutes is not None else None
    return {
        "source_file": f"{fleet}_tripdata_{month or str(pickup or '2025-01')[:7]}.parquet",
        "vendor_id": 2,
        f"{prefix}_pickup_datetime": start,
        f"{prefix}_dropoff_datetime": end,
        "passenger_count": 1,
        "trip_distance": 2.5,
        "store_and_fwd_flag": "N",
        "pu_location_id": 1,
        "do_location_id": 23,
        "payment_type": 1,
        "fare_amount": 12.0,
        "tip_amount": 3.0,
        "total_amount": 15.0,
        **overrides,
    }


def yellow_payload(seconds, location=1, amount=10.0, **fields):
    epoch_millis = round(
        (after(seconds) - datetime(1970, 1, 1)) / timedelta(milliseconds=1)
    )
    ride = {"PULocationID": location, "DOLocationID": 2, "total_amount": amount}
    return json.dumps({**ride, "tpep_pickup_datetime": epoch_millis, **fields})


def green_payload(seconds, location=1, tip=1.0, **fields):
    ride = {"PULocationID": location, "tip_amount": tip}
    return json.dumps({**ride, "lpep_pickup_datetime": str(after(seconds)), **fields})


def to_arrow_table(table, rows):
    """Convert dicts or tuples to an Arrow table using the schema of the named input table."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(output_dir, rows_by_table, base_dir=None):
    """Write each input table as a Parquet directory, also copying its file from `base_dir` if given."""
    for table in SCHEMAS:
        table_dir = Path(output_dir) / f"{table}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            table_dir / "own.parquet",
        )
        if base_dir:
            shutil.copyfile(base_dir / f"{table}.parquet", table_dir / "base.parquet")
    return str(output_dir)


def create_duckdb_views(data_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def _sort_key(row):
    def value_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return [value_key(value) for value in row]


def sort_rows(rows):
    """Return rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, selecting only `columns` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, connection, query):
    cursor = connection.execute(query)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df.collect(), cursor.fetchall())


def run_cases_concurrently(request, param_name, run_case):
    """Run each selected case that uses a module-scoped fixture and return completed futures by case.

    Small Spark jobs leave most cores idle, so several concurrent cases take little longer than one.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [
        item.callspec.params[param_name]
        for item in test_items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def get_physical_plan(df):
    """Return the formatted physical plan without truncation."""
    explain_string = df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")
