"""Tests for fetching and loading API pages, using mock responses read through file URLs."""

import json

import pytest

from tests.support import collect_sorted
from tripyard.dataset import SCHEMAS
from tripyard.plans.api.books import load_books
from tripyard.plans.api.searches import absent_pages, parse_pages
from tripyard.plans.api.trip_feeds import audit_feeds, load_trip_pages
from tripyard.session import create_local_dataframe
from tripyard.sources import pages
from tripyard.storage.table import Table


def test_offset_pagination_stops_at_reported_total(spark, tmp_path):
    for query, total in (("a+b", 5), ("c", 2)):
        for offset in range(0, 8, 2):
            body = json.dumps({"numFound": total, "docs": []})
            (tmp_path / f"{query}-{offset}-2").write_text(body)
    searches = create_local_dataframe(
        spark, [(1, "a b"), (2, "c")], "search_id bigint, search_text string"
    )
    url = tmp_path.as_uri() + "/{query}-{offset}-{limit}"
    pages_df = pages.fetch_offset_pages(searches, url, page_size=2, concurrency=2)
    assert pages_df.columns == ["search_id", "search_text", "page_offset", "body"]
    assert collect_sorted(pages_df.dropna(), "search_id", "page_offset") == [
        (1, 0),
        (1, 2),
        (1, 4),
        (2, 0),
    ]


def test_http_get_attempts_unreachable_url_three_times(tmp_path, monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(pages.time, "sleep", sleep_calls.append)
    status, body = pages.http_get((tmp_path / "absent").as_uri())
    assert status >= pages.MIN_ERROR_STATUS and body is None and len(sleep_calls) == 3


def test_missing_pages_are_reported_as_offset_ranges(spark):
    searches = {1: (901, [0, 50, 300, 500, 2000]), 2: (200, [0, 100]), 3: (500, [100])}
    searches[4] = (2**63 - 1, [0])
    rows = [
        (search_id, "x", offset, json.dumps({"numFound": total, "docs": []}))
        for search_id, (total, offsets) in searches.items()
        for offset in offsets
    ]
    assert collect_sorted(
        absent_pages(
            parse_pages(create_local_dataframe(spark, rows, SCHEMAS["book_pages"]))
        )
    ) == [
        (1, 100, 200),
        (1, 400, 400),
        (1, 600, 900),
        (3, 0, 0),
        (4, 100, 2**63 - 8),
    ]


def trip_pages(spark, **records_by_feed):
    rows = [
        (int(feed.removeprefix("feed_")), page_no, 200, json.dumps(body))
        for feed, records in records_by_feed.items()
        for page_no, body in ((1, records), (2, []))
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["trip_pages"])


def test_incremental_audit_resumes_from_stored_state(spark, tmp_path):
    audit_table = Table(spark, tmp_path)
    audit_feeds(trip_pages(spark, feed_1=[{"a": 1}]), audit_table)
    next_batch_df = trip_pages(
        spark, feed_1=[{"a": 1}], feed_2=[{"a": 2}], feed_3=[{"a": 3, "b": None}]
    )
    audit_feeds(next_batch_df, audit_table)
    versions = collect_sorted(
        audit_table.read(), "feed_id", "new_fields", "schema_version"
    )
    assert versions == [(1, 1, 1), (2, 0, 1), (3, 1, 2)]


def make_book_page_df(spark, docs):
    body = f'{{"numFound": 1, "docs": {docs}}}'
    return create_local_dataframe(spark, [(1, "x", 0, body)], SCHEMAS["book_pages"])
