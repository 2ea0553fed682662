"""Reconcile saved catalogue search pages against the result counts reported by the API."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import read_input
from tripyard.functions.columns import evaluate_once
from tripyard.functions.json_values import (
    conform,
    elements,
    is_object,
    member,
    parse_document,
)
from tripyard.functions.numbers import floor_divide
from tripyard.operators.frames import repartition_if_few_splits
from tripyard.session import allow_duplicate_json_keys, force_skew_join_optimization
from tripyard.sources.pages import OFFSET_PAGE_SIZE
from tripyard.storage.scratch import materialize

PAGE_KEY = ("search_id", "page_offset")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse `num_found` and `docs` (as variants), keeping `body` only for non-object pages."""
    allow_duplicate_json_keys(pages.sparkSession)
    content = F.col("content")
    document = evaluate_once(parse_document(F.col("body")))
    parsed_pages = repartition_if_few_splits(pages, *PAGE_KEY).withColumn(
        "content", document
    )
    return parsed_pages.select(
        *PAGE_KEY,
        is_object(content).alias("is_object"),
        F.when(~is_object(content), F.col("body")).alias("body"),
        conform(member(content, "numFound"), "integer").alias("num_found"),
        elements(member(content, "docs")).alias("docs"),
    )


def _with_pagination_stats(parsed_pages: DataFrame, page_size: int) -> DataFrame:
    """Compute `size` for readable pages and a zero-based `number` for expected pages.

    `num_found` and `wanted_pages` are per-search values derived from the search's first page.
    """
    force_skew_join_optimization(parsed_pages.sparkSession)
    offset = F.col("page_offset")
    total = F.col("num_found")
    size = F.when(total.isNotNull(), F.array_size("docs")).alias("size")
    pages = materialize(parsed_pages.select(*PAGE_KEY, total, size), "page-sizes")
    totals = pages.filter((offset == 0) & F.isnotnull("size")).select(
        "search_id", total
    )

    expected_pages = F.when(
        total > 0, floor_divide(total - 1, page_size) + 1
    ).otherwise(1)
    page_index = F.when(
        (offset >= 0) & (offset % page_size == 0), floor_divide(offset, page_size)
    )
    is_expected = page_index < expected_pages
    return (
        pages.drop("num_found")
        .join(totals, "search_id", "left")
        .withColumns(
            {"wanted_pages": expected_pages, "number": F.when(is_expected, page_index)}
        )
    )


def absent_pages(
    parsed_pages: DataFrame, page_size: int = OFFSET_PAGE_SIZE
) -> DataFrame:
    """Return each search's missing page ranges, from `first_offset` to `last_offset`.

    The expected range emits +1 at its start and -1 at its end, and each received page emits the
    opposite at its own bounds. These deltas cancel except at gap boundaries, which avoids
    enumerating every expected page when the reported total is very large.
    """
    pages = _with_pagination_stats(parsed_pages, page_size)
    page_index = F.col("number")
    expected_deltas = F.stack(
        F.lit(2), F.lit(0).cast("bigint"), F.lit(1), "wanted_pages", F.lit(-1)
    )
    received_deltas = F.stack(F.lit(2), page_index, F.lit(-1), page_index + 1, F.lit(1))
    gap_end = F.lead(page_index).over(
        Window.partitionBy("search_id").orderBy(page_index)
    )
    return (
        pages.select("search_id", "wanted_pages")
        .distinct()
        .select("search_id", expected_deltas.alias("number", "mark"))
        .union(
            pages.filter(page_index.isNotNull()).select("search_id", received_deltas)
        )
        .groupBy("search_id", "number")
        .agg(F.sum("mark").alias("mark"))
        .filter(F.col("mark") != 0)
        .withColumn("last_number", gap_end - 1)
        .filter(F.col("mark") > 0)
        .select("search_id", page_index * page_size, F.col("last_number") * page_size)
        .toDF("search_id", "first_offset", "last_offset")
    )


def book_search_audit(
    spark: SparkSession, data_dir: str, page_size: int = OFFSET_PAGE_SIZE
) -> DataFrame:
    """Count missing, unreadable and unexpected pages per search, and flag complete searches.

    A load accepts incomplete searches, so use this audit to find the ones to refetch.
    """
    pages = _with_pagination_stats(
        parse_pages(read_input(spark, data_dir, "book_pages")), page_size
    )
    is_expected = F.isnotnull("number")
    audit = pages.groupBy("search_id", "num_found", "wanted_pages").agg(
        (F.col("wanted_pages") - F.count_if(is_expected)).alias("absent_pages"),
        F.count_if(is_expected & F.isnull("size")).alias("unreadable_pages"),
        F.count_if(~is_expected).alias("surplus_pages"),
        F.coalesce(F.sum(F.when(is_expected, F.col("size"))), F.lit(0)).alias(
            "docs_received"
        ),
    )
    has_all_pages = (F.col("absent_pages") == 0) & (F.col("unreadable_pages") == 0)
    return audit.withColumn(
        "complete", has_all_pages & F.equal_null("docs_received", "num_found")
    )
