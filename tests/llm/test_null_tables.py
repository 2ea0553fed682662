"""Test every query on all-null tables, where no batch contains any words."""

import hashlib

import pytest

from tests.support import run_cases_concurrently
from tripyard.llm import queries
from tripyard.llm.corpus import SCHEMAS
from tripyard.session import create_local_dataframe

EMPTY_SHA256 = hashlib.sha256().hexdigest()

# Expected leading column values, after the null id, for each of the two identical input rows.
EXPECTED = {
    queries.document_quality: (0, 0, 0, 0, 0, True, False),
    queries.personal_data_spans: (0, 0, 0, 0, EMPTY_SHA256, ""),
    queries.near_copy_classes: (None, 2),
    queries.document_licenses: (0, 0, None, None, "", "", 0.0),
    queries.language_model_scores: (False, 1, 1, 2),
    queries.source_mix: (0, 0, 0.0, 0),
    queries.document_toxicity: (False, 0.0, 0),
    queries.token_round_trip: (0, EMPTY_SHA256, EMPTY_SHA256),
    queries.repeated_span_removal: (0, 0, EMPTY_SHA256),
}


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        rows = [[None] * len(schema.split(","))] * 2
        create_local_dataframe(spark, rows, schema).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def results(request, spark, null_dir):
    return run_cases_concurrently(
        request, "query", lambda query: query(spark, null_dir).collect()
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_null_document_is_treated_as_empty(results, query):
    expected = (None, *EXPECTED[query])
    assert [row[: len(expected)] for row in results[query].result()] == [expected] * 2


def test_null_embeddings_have_no_neighbors(spark, null_dir):
    assert queries.nearest_embeddings(spark, null_dir).collect() == []
