"""Tests for loading data without a predefined schema. The inline documents are synthetic."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import assert_same_rows, write_tables
from tripyard.plans.api import duckdb_sql
from tripyard.plans.api.trip_feeds import trip_pages_all_fields

EDITIONS = '"editions": {"numFound": 2, "docs": [{"language": ["en", "en"]}, 7]}'
RECORDS = [
    (1, 1, '{"key": "a", "title": "overruled", "gone": 1}'),
    (
        2,
        1,
        '{"key": "a", "title": "A", "author_key": ["x", null, "x"], "grid": [[1], []]}',
    ),
    (
        3,
        1,
        '{"key": "b", "title": 5, "edition_count": 2, "void": null, "none": [], '
        + EDITIONS
        + "}",
    ),
    (4, 1, '{"key": 7}'),
    (5, 1, '{"key": "cut'),
    (
        6,
        2,
        '{"key": "a", "title": "x", "title": "\\u00c5", "author_key": ["y"], "pageCount": 1}',
    ),
    (
        7,
        2,
        '{"key": "a ", "edition_count": 2.0, "author_key": "z", "page_count": "many"}',
    ),
    (8, 2, None),
]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("deliveries"), {"book_deliveries": RECORDS}
    )


def elements_below(value):
    if isinstance(value, dict):
        return sum(map(elements_below, value.values()))
    return (
        len(value) + sum(map(elements_below, value)) if isinstance(value, list) else 0
    )


def test_field_profile_covers_all_non_null_trip_api_values(spark, data_dir, duck):
    json_types = {
        str: "string",
        Decimal: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    loaded_pages_sql = f"""
        SELECT feed_id, body FROM trip_pages
        SEMI JOIN ({duckdb_sql.FEED_TRIPS}) USING (feed_id, page_no)"""
    groups = defaultdict(list)
    for feed_id, body in duck.execute(loaded_pages_sql).fetchall():
        for record in json.loads(body, parse_int=Decimal, parse_float=Decimal):
            for field, value in record.items():
                if value is not None:
                    groups[feed_id, field, json_types[type(value)]].append(value)

    def summarize(json_type, values):
        if json_type == "number":
            return (
                float((sum(values) * 100).to_integral_value(ROUND_HALF_UP) / 100),
                None,
                None,
            )
        return (
            (None, min(values), max(values))
            if json_type == "string"
            else (None, None, None)
        )

    expected = [
        (*key, len(values), *summarize(key[2], values))
        for key, values in groups.items()
    ]
    assert_same_rows(trip_pages_all_fields(spark, data_dir).collect(), expected)
