"""Load a book catalogue from an offset-paginated search API into parent and child tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_input
from tripyard.functions.json_values import Shape, conform, exceeds, member
from tripyard.operators.discovery import profile_json_paths
from tripyard.operators.frames import repartition_if_few_splits, union_by_name
from tripyard.operators.nested import (
    LIST_INDEX,
    LOAD_ID,
    PARENT_ID,
    PATH_SEPARATOR,
    ROW_ID,
    normalize,
    row_id,
)
from tripyard.operators.unnest import unnest
from tripyard.plans.api.loads import Destination
from tripyard.plans.api.searches import PAGE_KEY, absent_pages, parse_pages
from tripyard.session import create_local_dataframe, run_concurrently
from tripyard.sources.pages import OFFSET_PAGE_SIZE, fetch_offset_pages
from tripyard.storage.scratch import materialize, create_scratch_folder, release

BOOK_LISTS = ("author_key", "author_name", "language", "ia")

BOOK_FIELDS: dict[str, Shape] = {
    "key": "string",
    "title": "string",
    "subtitle": "string",
    "first_publish_year": "integer",
    "edition_count": "integer",
    "has_fulltext": "boolean",
    **{name: ["string"] for name in BOOK_LISTS},
    "editions": {
        "numFound": "integer",
        "docs": [{"key": "string", "title": "string", "language": ["string"]}],
    },
    "ratings": {"average": "float", "count": "integer"},
}


def _parse_typed_pages(pages: DataFrame, schema: Shape) -> DataFrame:
    """Parse pages, converting each element of `docs` to a struct with a typed `book`.

    The struct's `text` holds the document's JSON if it has no key or has undeclared fields.
    """

    def apply_schema(doc: Column) -> Column:
        is_missing_key = conform(member(doc, "key"), "string").isNull()
        return F.struct(
            conform(doc, schema).alias("book"),
            F.when(is_missing_key | exceeds(doc, BOOK_FIELDS), F.to_json(doc)).alias(
                "text"
            ),
        )

    return parse_pages(pages).withColumn("docs", F.transform("docs", apply_schema))


def _get_latest_books(typed_pages: DataFrame) -> DataFrame:
    """Deduplicate books by key, keeping the latest record by search, page and position."""
    docs = typed_pages.select(*PAGE_KEY, F.posexplode("docs").alias("position", "doc"))
    return (
        docs.filter(F.isnotnull("doc.book.key"))
        .groupBy("doc.book.key")
        .agg(F.max_by("doc", F.struct(*PAGE_KEY, "position")).alias("doc"))
        .select(
            "doc.book.*",
            row_id("books", "key").alias(ROW_ID),
            F.col("doc.text").alias("body"),
        )
    )


def build_book_tables(pages: DataFrame, fields: Sequence[str]) -> dict[str, DataFrame]:
    """Build the parent and child tables for a subset of `BOOK_FIELDS` without a full load."""
    schema = {name: BOOK_FIELDS[name] for name in ("key", *fields)}
    books = _get_latest_books(_parse_typed_pages(pages, schema)).drop("body")
    return normalize("books", materialize(books, "books"))


def _rejects(typed_pages: DataFrame) -> DataFrame:
    unreadable_pages = typed_pages.filter(~F.col("is_object")).select(
        *PAGE_KEY, F.lit("unreadable_page").alias("reason"), F.col("body").alias("text")
    )
    missing_key_docs = (
        typed_pages.select(*PAGE_KEY, F.posexplode("docs").alias("position", "doc"))
        .filter(F.isnull("doc.book.key") & F.isnotnull("doc.text"))
        .select(*PAGE_KEY, "position", "doc.text", F.lit("no_key").alias("reason"))
    )
    return union_by_name([unreadable_pages, missing_key_docs])


def load_books(
    pages: DataFrame, destination: Destination, *, page_size: int = OFFSET_PAGE_SIZE
) -> None:
    """Overwrite `books` and its child tables (one per array) with each book's latest record.

    Fields in `BOOK_FIELDS` populate typed tables. Only books with undeclared fields are traversed
    again to write those fields to the destination's document store; `Destination.read` combines
    both. Unreadable pages and documents without a key go to `load_rejects`, missing pages are
    listed in `load_absent_pages`, and the load is recorded in `load_history`.
    """
    with destination.load() as load:
        typed_pages = materialize(_parse_typed_pages(pages, BOOK_FIELDS), "book-pages")
        books, missing_ranges = run_concurrently(
            destination.spark,
            lambda: materialize(_get_latest_books(typed_pages), "books"),
            lambda: absent_pages(typed_pages, page_size),
        )
        undeclared_fields = unnest(
            books.filter("body IS NOT NULL"), "books", BOOK_FIELDS
        )
        load.replace(
            normalize("books", books.drop("body").withColumn(LOAD_ID, F.lit(load.id))),
            {"rejects": _rejects(typed_pages), "absent_pages": missing_ranges},
            undeclared_fields.withColumn(LOAD_ID, F.lit(load.id)),
        )
        release(typed_pages, books)


def load_book_api(url: str, searches: Sequence[str], destination: Destination) -> None:
    """Fetch and load search results from a URL template containing `{query}` and `{offset}`.

    If a request fails permanently, the load fails and the existing tables are left unchanged.
    """
    schema = "search_id bigint, search_text string"
    pages = fetch_offset_pages(
        create_local_dataframe(destination.spark, enumerate(searches), schema), url
    )
    if failed := pages.filter(F.isnull("body")).first():
        raise ConnectionError(
            f"no page at offset {failed.page_offset} for {failed.search_text!r}"
        )
    load_books(pages, destination)


def _load_books(spark: SparkSession, data_dir: str) -> Destination:
    destination = Destination(spark, create_scratch_folder(spark, "catalogue"))
    pages = read_input(spark, data_dir, "book_pages")
    load_books(pages, destination)
    return destination


def _book_keys(destination: Destination) -> DataFrame:
    """Return each book's key with its row ID renamed to `PARENT_ID`, the child tables' join key."""
    return (
        destination.table("books")
        .read()
        .select(ROW_ID, "key")
        .toDF(PARENT_ID, "book_key")
    )


def book_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue and return the declared columns of the `books` table.

    Overlapping searches return duplicate books. The table keeps the latest record for each.
    """
    books = _load_books(spark, data_dir).table("books").read()
    return books.select(
        F.col("key").alias("book_key"),
        "title",
        "subtitle",
        "first_publish_year",
        "edition_count",
        "has_fulltext",
        "editions__num_found",
        "ratings__average",
        "ratings__count",
        F.col(ROW_ID).alias("row_id"),
        F.col(LOAD_ID).alias("load_id"),
    )


def book_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the string-array child tables, each with its book key.

    Element positions, duplicates and nulls are preserved, so every array can be reconstructed.
    """
    destination = _load_books(spark, data_dir)
    table_names = [f"books{PATH_SEPARATOR}{name}" for name in BOOK_LISTS]
    items = union_by_name(
        destination.table(n).read().withColumn("table_name", F.lit(n))
        for n in table_names
    )
    return items.join(_book_keys(destination), PARENT_ID).select(
        "table_name",
        "book_key",
        F.col(LIST_INDEX).alias("list_index"),
        "value",
        F.col(ROW_ID).alias("row_id"),
        F.col(PARENT_ID).alias("parent_id"),
    )


def book_edition_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join books to their editions and edition languages on the stored row and parent IDs.

    An edition without languages produces one row; a book without editions produces none.
    """
    destination = _load_books(spark, data_dir)
    editions = destination.table("books__editions__docs").read()
    languages = destination.table("books__editions__docs__language").read()
    languages = languages.select(PARENT_ID, LIST_INDEX, "value")
    return (
        editions.join(_book_keys(destination), PARENT_ID)
        .join(languages.toDF(ROW_ID, "language_index", "language"), ROW_ID, "left")
        .select(
            "book_key",
            F.col(LIST_INDEX).alias("edition_index"),
            "language_index",
            F.col("key").alias("edition_key"),
            F.col("title").alias("edition_title"),
            "language",
        )
    )


def book_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count after a second load overwrites the first.

    The counts come from the stored tables, so they show that reloading creates no duplicates.
    """
    destination = _load_books(spark, data_dir)
    load_books(read_input(spark, data_dir, "book_pages"), destination)
    return destination.row_counts()


def book_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the book documents, counting occurrences of each JSON path and type.

    This reveals new fields and inconsistent types before a load converts mismatched values to
    null.
    """
    pages = repartition_if_few_splits(
        read_input(spark, data_dir, "book_pages"), *PAGE_KEY
    )
    return profile_json_paths(pages, "body", "docs")
