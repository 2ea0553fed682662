"""Fetch paginated JSON API responses on the executors.

Responses are materialized as they arrive, so a load can reread them without calling the API again.
The loaders accept saved pages whether they were fetched here or elsewhere.
"""

import time
from collections.abc import Callable, Iterator
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.json_values import conform, elements, member, parse_document
from tripyard.operators.frames import union_by_name
from tripyard.session import allow_duplicate_json_keys
from tripyard.storage.scratch import materialize

# Takes a URL and returns the HTTP status and response body.
Fetch = Callable[[str], tuple[int, str | None]]

NUMBERED_PAGE_SIZE = 1000
OFFSET_PAGE_SIZE = 100
MIN_ERROR_STATUS = 400
MAX_CONCURRENT_REQUESTS = 16

_FIRST_WAVE_PAGES, _MAX_WAVE_PAGES = 4, 4096
_MAX_ATTEMPTS = 3
_TIMEOUT_SECONDS = 60
_NETWORK_ERROR_STATUS = 599
_RETRYABLE_STATUSES = (429, 500, 502, 503, 504, _NETWORK_ERROR_STATUS)


def http_get(url: str) -> tuple[int, str | None]:
    """Fetch a URL, retrying transient failures with backoff."""
    for attempt in range(_MAX_ATTEMPTS):
        time.sleep(attempt**2)
        try:
            with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except HTTPError as error:
            status = error.code
        except OSError:
            status = _NETWORK_ERROR_STATUS
        if status not in _RETRYABLE_STATUSES:
            break
    return status, None


def fetch_numbered_pages(
    feeds: DataFrame,
    fetch: Fetch = http_get,
    *,
    page_size: int = NUMBERED_PAGE_SIZE,
    concurrency: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Fetch feeds of unknown length as rows of `feed_id`, `page_no`, `http_status` and `body`.

    `feeds` has `feed_id` and a `url` template with `{page}` and optionally `{page_size}`. Pages are
    requested in batches of increasing size until each feed returns an empty or failed page. A batch
    may include later pages, which the loader ignores.
    """
    allow_duplicate_json_keys(feeds.sparkSession)
    batches = []
    start_page, batch_size = 1, _FIRST_WAVE_PAGES
    pending_feeds = feeds
    while not batches or not pending_feeds.isEmpty():
        page_numbers = F.sequence(
            F.lit(start_page).cast("bigint"), F.lit(start_page + batch_size - 1)
        )
        requests = pending_feeds.select(
            "feed_id", "url", F.explode(page_numbers).alias("page_no")
        )
        url = _render_template(
            F.col("url"), page=F.col("page_no"), page_size=F.lit(page_size)
        )
        batches.append(_fetch_all(requests.withColumn("url", url), fetch, concurrency))

        has_records = F.array_size(elements(parse_document(F.col("body")))) > 0
        nonempty_pages = batches[-1].filter(
            (F.col("http_status") < MIN_ERROR_STATUS) & has_records
        )
        active_feeds = (
            nonempty_pages.groupBy("feed_id")
            .count()
            .filter(F.col("count") == batch_size)
        )
        pending_feeds = materialize(
            feeds.join(active_feeds, "feed_id", "left_semi"), "feeds"
        )
        start_page = start_page + batch_size
        batch_size = min(batch_size * 2, _MAX_WAVE_PAGES)
    return union_by_name(batches)


def fetch_offset_pages(
    searches: DataFrame,
    url: str,
    fetch: Fetch = http_get,
    *,
    page_size: int = OFFSET_PAGE_SIZE,
    concurrency: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Fetch search results as rows of `search_id`, `search_text`, `page_offset` and `body`.

    `searches` has `search_id` and `search_text`. `url` is a template with `{query}`, `{offset}` and
    optionally `{limit}`. The `numFound` total on each first page determines the remaining offsets,
    which are fetched in parallel. Failed requests have a null body.
    """

    def fetch_at_offsets(df: DataFrame, offsets: Column) -> DataFrame:
        requests = df.select(
            "search_id", "search_text", F.explode(offsets).alias("page_offset")
        )
        request_url = _render_template(
            F.lit(url),
            query=F.url_encode("search_text"),
            offset=F.col("page_offset"),
            limit=F.lit(page_size),
        )
        pages = _fetch_all(requests.withColumn("url", request_url), fetch, concurrency)
        body = F.when(F.col("http_status") < MIN_ERROR_STATUS, F.col("body"))
        return pages.withColumn("body", body).drop("http_status")

    allow_duplicate_json_keys(searches.sparkSession)
    first_pages = fetch_at_offsets(searches, F.array(F.lit(0).cast("bigint")))
    total = conform(member(parse_document(F.col("body")), "numFound"), "integer")
    multi_page_searches = first_pages.withColumn("total", total).filter(
        F.col("total") > page_size
    )
    step = F.lit(page_size).cast("bigint")
    return first_pages.unionByName(
        fetch_at_offsets(
            multi_page_searches, F.sequence(step, F.col("total") - 1, step)
        )
    )


def _render_template(template: Column, **values: Column) -> Column:
    for name, value in values.items():
        template = F.replace(template, F.lit(f"{{{name}}}"), value.cast("string"))
    return template


def _fetch_all(requests: DataFrame, fetch: Fetch, concurrency: int) -> DataFrame:
    """Fetch each row's `url` and replace that column with the response `http_status` and `body`."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, url in enumerate(batch["url"].to_pylist()):
                status, body = fetch(url)
                yield (
                    batch.slice(row_index, 1)
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

    schema = f"{requests.schema.toDDL()}, http_status int, body string"
    responses = requests.repartition(concurrency, "url").mapInArrow(
        fetch_partition, schema
    )
    return materialize(responses.drop("url"), "pages")
