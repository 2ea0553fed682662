"""Tests for profiling JSON paths in nested documents, using synthetic API pages."""

import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted
from tripyard.operators.discovery import profile_json_paths
from tripyard.session import create_local_dataframe

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.just(0.5)
    | st.text("[{a", max_size=2)
)
JSON_KEYS = st.text("aA. '_", max_size=2)
VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children) | st.dictionaries(JSON_KEYS, children),
)
JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
}


def make_pages_df(spark, *bodies):
    return create_local_dataframe(
        spark, [(body,) for body in bodies], "body string"
    ).repartition(2)


def iter_json_entries(document):
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        text = json.dumps(value)
        scalar_type = "null" if value is None else "float" if "." in text else "integer"
        yield path, JSON_TYPE_BY_FIRST_CHAR.get(text[0], scalar_type)
        if isinstance(value, dict):
            stack += [(f"{path}__{key}", child) for key, child in value.items()]
        if isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(VALUES, min_size=10, max_size=20))
def test_profile_counts_values_at_any_nesting_depth(spark, values):
    documents = [
        {"v": value} for value in [*values, json.loads("[" * 40 + "1" + "]" * 40)]
    ]
    pages_df = make_pages_df(
        spark, *(json.dumps({"docs": documents[n::3]}) for n in range(3))
    )
    occurrences = Counter(
        entry for document in documents for entry in iter_json_entries(document)
    )
    document_counts = Counter(
        entry for document in documents for entry in set(iter_json_entries(document))
    )
    expected = sorted(
        (*entry, count, document_counts[entry]) for entry, count in occurrences.items()
    )
    assert collect_sorted(profile_json_paths(pages_df, "body", "docs")) == expected


def test_profile_skips_malformed_pages_and_non_object_documents(spark):
    malformed_bodies = [
        None,
        "",
        "[]",
        '"docs"',
        '{"docs": {"a": {}}}',
        '{"docs": [{"a": NaN}]}',
    ]
    mixed_body = '{"docs": [7, [{"a": 1}], {"a__b": 1.0, "a": {"b": 1e3}}]}'
    pages_df = make_pages_df(spark, *malformed_bodies, mixed_body)
    assert collect_sorted(profile_json_paths(pages_df, "body", "docs")) == [
        ("a", "object", 1, 1),
        ("a__b", "float", 2, 1),
    ]
