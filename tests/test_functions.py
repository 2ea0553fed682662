import csv
import hashlib
import io
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripyard.functions.csv_fields import Field, FieldType, parse_line, split_fields
from tripyard.functions.fingerprint import fingerprint, fingerprint_fields
from tripyard.functions.json_records import ANY_OBJECT_SCHEMA, parse_json_as
from tripyard.functions.money import money_sum, whole_cents
from tripyard.functions.naming import snake_case, snake_case_names
from tripyard.functions.numbers import plain_decimal, whole_number
from tripyard.functions.times import (
    epoch_millis,
    from_epoch_millis,
    hour_start,
    parse_time,
    time_text,
)
from tripyard.periods import Interval, Month, merge_intervals
from tripyard.session import create_local_dataframe

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function to values of a given Spark type."""

    def run(function, data_type, values):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return run


def test_plain_decimal_uses_shortest_representation_for_large_values(evaluate):
    values = [2e23, -1e23, 1e16, 2.0**63, 1.2345678901234567e300, 5e22]
    assert evaluate(plain_decimal, "double", values) == [
        f"{Decimal(repr(v)):f}" for v in values
    ]


def test_plain_decimal_never_uses_scientific_notation(evaluate):
    values = [12.0, 2.5, -0.0, 0.0005, 1e7, 12345678.91, -1e22, 0.1 + 0.2, None]
    expected = ["12", "2.5", "0", "0.0005", "10000000", "12345678.91", "-1" + "0" * 22]
    assert evaluate(plain_decimal, "double", values) == [
        *expected,
        "0.30000000000000004",
        None,
    ]


def test_whole_number_truncates_and_returns_null_outside_int64_range(evaluate):
    values = [3.7, -3.7, -(2.0**63), 2.0**63, nan, inf, None]
    assert evaluate(whole_number, "double", values) == [
        3,
        -3,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_half_cents_round_away_from_zero(evaluate):
    values = [1.005, -1.005, 2.675, 0.004, nan]
    assert evaluate(whole_cents, "double", values) == [101, -101, 268, 0, None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_under_any_partitioning(spark, partitions):
    amounts = spark.range(0, 300_001, 1, partitions).select(
        F.when(F.col("id") == 0, 9e12).otherwise(0.01).alias("amount")
    )
    assert amounts.agg(money_sum("amount")).first()[0] == 9e12 + 3000


def test_time_functions_ignore_session_timezone_dst_gap(evaluate):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 500_900)
    assert evaluate(time_text, "timestamp_ntz", [dst_gap_time]) == [
        "2025-03-09 02:30:00"
    ]
    assert evaluate(hour_start, "timestamp_ntz", [dst_gap_time]) == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate(epoch_millis, "timestamp_ntz", [dst_gap_time]) == [
        1_741_487_400_500
    ]
    whole_second = dst_gap_time.replace(microsecond=0)
    assert evaluate(from_epoch_millis, "bigint", [1_741_487_400_000]) == [whole_second]


def test_epoch_millis_rounds_down_before_1970(evaluate):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_500)
    assert evaluate(epoch_millis, "timestamp_ntz", [before_epoch]) == [-1]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00\n",
        "NaT",
        "",
    ]
    parsed = evaluate(parse_time, "string", ["2024-02-29 23:59:59", *invalid])
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid)


def test_fingerprints_collide_across_routes_without_separator(spark):
    start = datetime(2024, 1, 15, 8)
    end = datetime(2024, 1, 15, 8, 10)
    trips = create_local_dataframe(
        spark,
        [(2, start, end, 1, 23, 12.0, 2.5), (2, start, end, 12, 3, 12.0, 2.5)],
        "vendor_id int, start timestamp_ntz, end timestamp_ntz, pu_location_id int, "
        "do_location_id int, fare_amount double, trip_distance double",
    )
    fields = fingerprint_fields("start", "end")
    first, second = trips.select(
        fingerprint(*fields), fingerprint(*fields, separator="|")
    ).collect()
    hash_input = b"22024-01-15 08:00:002024-01-15 08:10:00123122.5"
    assert first[0] == second[0] == hashlib.md5(hash_input).hexdigest()
    assert first[1] != second[1]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a," é\\', max_size=5), min_size=2, max_size=5), min_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert evaluate(split_fields, "string", buffer.getvalue().splitlines()) == records


def test_whole_number_type_accepts_zero_fraction_but_integer_does_not(evaluate):
    values = ["3", "3.0", "3.5", "3000000000", ""]
    assert evaluate(FieldType.INTEGER.parse, "string", values) == [
        3,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(FieldType.WHOLE_NUMBER.parse, "string", values) == [
        3,
        3,
        None,
        3 * 10**9,
        None,
    ]


def test_quoted_and_unquoted_lines_parse_identically(evaluate):
    """Quoted lines bypass the whole-line match and fall back to per-field validation."""
    days = [
        f"{y}-{m:02d}-{d:02d}"
        for y, m, d in product((2024, 2025), range(14), (0, 29, 30, 31))
    ]
    records = [(f"{day} 23:59:59", "007", "-0.10", "null") for day in days]
    records += [
        ("", "9" * int_len, "9" * dec_len, "")
        for int_len, dec_len in product((9, 10), (18, 400))
    ]
    field_types = (FieldType.TIME, FieldType.INTEGER, FieldType.DECIMAL, FieldType.TEXT)
    fields = [Field(field_type.name, field_type) for field_type in field_types]

    def parse_records(quote):
        lines = [
            ",".join(quote + text + quote for text in record) for record in records
        ]
        return evaluate(lambda line: parse_line(line, fields), "string", lines)

    unquoted = parse_records("")
    assert unquoted == parse_records('"')
    valid_date_count = 2 * (11 + 11 + 7) + 1
    assert sum(line.reason is None for line in unquoted) == valid_date_count + 1
    assert [line.bad_column for line in unquoted[-4:]] == [
        None,
        "DECIMAL",
        "INTEGER",
        "INTEGER",
    ]


def test_json_type_mismatch_nulls_only_the_affected_field(evaluate):
    values = ["7", "7.0", '"7"', '""', "[7]", '{"b": 2}', str(2**63), "null"]
    payloads = [f'[{{"a": {value}, "b": 1}}, {{"A": 1}}]' for value in values]
    data_type = "array<struct<a: bigint, b: int>>"
    parsed = evaluate(lambda text: parse_json_as(text, data_type), "string", payloads)
    assert [result.fits for result in parsed] == [True, *[False] * 6, True]
    assert [result.value for result in parsed] == [
        [(a, 1), (None, None)] for a in [7, *[None] * 7]
    ]


def test_any_object_schema_matches_only_a_single_json_object(evaluate):
    valid = [' {"a": [1], "a": 2, "_": {}} ', "{}"]
    invalid = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "[{}]",
        "null",
        "7",
        "{'a': 1}",
        " ",
        "",
        None,
    ]
    matches = evaluate(
        lambda text: parse_json_as(text, ANY_OBJECT_SCHEMA)["fits"],
        "string",
        valid + invalid,
    )
    assert matches == [True] * len(valid) + [False] * len(invalid)


def test_snake_case():
    names = [
        "VendorID",
        "PULocationID",
        "RatecodeID",
        "Airport_fee",
        "numFound",
        " a  b__c ",
        "?",
    ]
    expected = [
        "vendor_id",
        "pu_location_id",
        "ratecode_id",
        "airport_fee",
        "num_found",
        "a_b_c",
    ]
    assert list(map(snake_case, names)) == [*expected, "unnamed"]


def test_colliding_names_raise_or_get_numeric_suffixes():
    with pytest.raises(ValueError, match="collide"):
        snake_case_names(["VendorID", "vendor_id"])
    assert snake_case_names(["a", "A", "a_"], number_clashes=True) == [
        "a",
        "a_2",
        "a_3",
    ]


def test_interval_lists_overlapping_months_with_exclusive_end():
    expected_months = [Month(2024, 12), Month(2025, 1), Month(2025, 2)]
    assert Interval.of("2024-12-15", "2025-02-10").months() == expected_months
    assert Interval.of(date(2025, 1, 15), "2025-02-01").months() == [
        Month.parse("2025-01")
    ]
    with pytest.raises(ValueError, match="empty"):
        Interval.of("2025-01-01", "2025-01-01")


def test_intervals_expand_to_day_boundaries_and_merge():
    first = Interval.of("2025-01-01 12:00", "2025-01-02 00:00:01").whole_days()
    adjacent, disjoint = map(
        Interval.parse, ("2025-01-03/2025-01-04", "2025-02-01/2025-02-02")
    )
    merged = merge_intervals([disjoint, adjacent, first])
    assert merged == [Interval.of("2025-01-01", "2025-01-04"), disjoint]
