"""Author analytics built by joining the book catalogue's child tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.dataset import read_input
from tripyard.functions.columns import ColumnOrName
from tripyard.operators.components import connected_components
from tripyard.operators.nested import PARENT_ID, ROW_ID
from tripyard.plans.api.books import build_book_tables
from tripyard.storage.scratch import materialize


def _distinct_values(
    child_table: DataFrame, output_col: str, value: ColumnOrName = "value"
) -> DataFrame:
    """Return each book's distinct non-null array elements as `output_col`."""
    return (
        child_table.select(PARENT_ID, value)
        .toDF(PARENT_ID, output_col)
        .dropna()
        .distinct()
    )


def author_language_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count and earliest publication year per author and language.

    Language codes have inconsistent case and whitespace, so they are trimmed and lowercased first.
    """
    pages = read_input(spark, data_dir, "book_pages")
    tables = build_book_tables(pages, ["first_publish_year", "author_key", "language"])
    authors = _distinct_values(tables["books__author_key"], "author_key")
    languages = _distinct_values(
        tables["books__language"], "language", F.lower(F.trim("value"))
    )
    return (
        authors.join(tables["books"].withColumnRenamed(ROW_ID, PARENT_ID), PARENT_ID)
        .join(languages, PARENT_ID)
        .groupBy("author_key", "language")
        .agg(
            F.count("*").alias("books"), F.min("first_publish_year").alias("first_year")
        )
    )


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and size of each author's connected component in the co-authorship graph.

    Authors are connected through shared books, and a component's ID is its minimum author key.
    An author with no co-authors forms a component of size one.
    """
    tables = build_book_tables(
        read_input(spark, data_dir, "book_pages"), ["author_key"]
    )
    book_authors = (
        tables["books__author_key"]
        .select(PARENT_ID, F.col("value").alias("source"))
        .dropna()
    )
    # Link each author to the book's minimum author key to avoid generating an edge for every pair.
    min_authors = book_authors.groupBy(PARENT_ID).agg(F.min("source").alias("target"))
    components = connected_components(book_authors.join(min_authors, PARENT_ID))

    authors = book_authors.select(F.col("source").alias("node")).distinct()
    authors = authors.join(components, "node", "left").select(
        F.col("node").alias("author_key"),
        F.coalesce("component", "node").alias("component"),
    )
    networks = components.groupBy("component").agg(
        F.min("node").alias("network_id"), F.count("*").alias("network_size")
    )
    return authors.join(materialize(networks, "networks"), "component", "left").select(
        "author_key",
        F.coalesce("network_id", "author_key").alias("network_id"),
        F.coalesce("network_size", F.lit(1)).alias("network_size"),
    )
