import duckdb
import pytest

from tripyard.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def corpus_dir(given_tables):
    return str(given_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus_views(corpus_dir):
    """A DuckDB connection with views over the corpus tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="session")
def corpus_texts(corpus_views):
    return dict(corpus_views.execute("SELECT doc_id, text FROM documents").fetchall())
