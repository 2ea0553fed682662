"""All addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tripyard.llm import queries
from tripyard.llm.arrays import sigmoid
from tripyard.llm.boosting import BoostedTrees, fit_platt_scaling
from tripyard.llm.pii import redact, with_pii_spans
from tripyard.llm.pii_candidates import STRICT_PII_KINDS, find_strict_spans
from tripyard.llm.pii_examples import generate_synthetic_examples


def reference_scan(text):
    def digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card_number(value):
        luhn_terms = [
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(digits(value)[::-1])
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in formats
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "1",
    "025",
    "256",
    "1.2",
    " ",
    "-",
    "+",
    "é",
    "(",
    "4111111111111111",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_strict_spans_match_reference_scan(text):
    assert find_strict_spans(text) == reference_scan(text)


def test_boosted_trees_learn_xor_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 4))
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 0.5)
    model = BoostedTrees.fit(features[:3000], labels[:3000], trees=20)
    assert ((model.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.95
    outcomes = rng.random(6000) < sigmoid(2 * features[:, 2] - 1)
    assert np.allclose(fit_platt_scaling(features[:, 2], outcomes), (2, -1), atol=0.15)


def test_recall_and_false_positive_rate_on_unseen_examples(spark):
    texts, true_spans = zip(*generate_synthetic_examples(1000, seed=99), strict=True)
    rows = collect_sorted_by_id(with_pii_spans(documents(spark, texts)))
    pairs = [
        ([span[:3] for span in row.pii_spans], expected)
        for row, expected in zip(rows, true_spans)
    ]
    assert (
        np.mean([expected[0] in predicted for predicted, expected in pairs if expected])
        > 0.93
    )
    assert (
        np.mean([bool(predicted) for predicted, expected in pairs if not expected])
        < 0.15
    )


def test_redaction_depends_on_format_and_context(spark):
    cases = {
        "Call me on 0301234567 today": "Call me on [PHONE] today",
        "Your order #0301234567 has left": None,
        "She was born on 04/05/1980 here": "She was born on [BIRTH_DATE] here",
        "It was published 04/05/1980 here": None,
        "😀 zoë.7@mail.example.org wrote": "😀 [EMAIL] wrote",
        "ann [at] example [dot] org": "[EMAIL]",
        'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001234567"': 'token = "[SECRET]"',
        "commit 0f1e2d3c4b5a69788796a5b4c3d2e1f001234567": None,
        "from 192.0.2.17 4111111111111111 it": "from [IP] [CARD] it",
        "Licensed under the Apache License, Version 2.0.": None,
    }
    rows = collect_sorted_by_id(with_pii_spans(documents(spark, list(cases))))
    assert {row.text: row.redacted_text for row in rows} == cases


def test_redact_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    adversarial_texts = [
        "9" * 50_000,
        "@" * 50_000,
        "a" * 50_000 + "@",
        "+1" + "(" * 50_000,
    ]
    clean_texts = [*EDGE_CASE_TEXTS, *adversarial_texts]
    long_text = generate_prose(1, 200_000)
    texts = [*clean_texts, f"{long_text} a@b.cd", "a@b.cd", "a@b.cd"]
    ids = [*range(len(texts) - 2), None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "pii_spans", "redacted_text", "row"
    )
    result = redact(docs)
    assert result.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(result)] == [
        *clean_texts,
        f"{long_text} [EMAIL]",
        *["[EMAIL]"] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_pii_spans(documents(spark, [])).collect() == []


def test_query_includes_all_strict_spans_and_ignores_plain_prose(
    spark, corpus_dir, corpus_texts
):
    for row in queries.personal_data_spans(spark, corpus_dir).collect():
        strict_spans = reference_scan(text := corpus_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in strict_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in strict_spans].count(kind)
            for kind in STRICT_PII_KINDS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]|AKIA", text)
