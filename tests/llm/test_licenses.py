import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tripyard.llm import queries
from tripyard.llm.license_rules import RULES, Rule
from tripyard.llm.licenses import BASE_PHRASES, scan_licenses

BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + len(phrase.split())]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return [
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    ]


def test_every_keyword_can_occur_in_its_pattern():
    assert len(RULES) > 200
    for rule in RULES:
        pattern_chars = re.sub(r"\W", "", re.compile(rule.pattern).pattern) + "©"
        assert all(
            re.search(".{0,3}".join(word), pattern_chars) for word in rule.keywords
        ), rule


def test_specific_license_suppresses_nested_matches(spark):
    cases = {
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "Permission is hereby granted, free of\n * charge, to any person obtaining a copy": "mit",
        "See https://creativecommons.org/licenses/by-sa/4.0/ and the ISC licence": "cc-by-sa,isc",
        "© 2024 Example. Tous droits réservés.": "all-rights-reserved,copyright",
        "Er kam mit dem Zug, to submit license plates.": "",
    }
    rows = scan_licenses(documents(spark, list(cases))).collect()
    assert {row.text: row.labels for row in rows} == cases


def test_priority_resolves_overlaps_and_ties_and_keywords_prefilter_rules(spark):
    rules = [
        Rule("gated", ("absent",), "a b c d e", 1.0),
        Rule("first", ("b",), "b c", 0.9),
        Rule("tie", ("b",), "b c", 0.8),
        Rule("left", ("a",), "a b", 0.7),
        Rule("right", ("c",), "c d", 0.6),
        Rule("wide", ("x",), "x b c", 0.5),
    ]
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, ["a b c d e", "x b c", "a b, a b; c-d"]), rules)
    )
    assert [
        ([(hit.label, hit.start, hit.end) for hit in row.detections], row.score)
        for row in rows
    ] == [
        ([("first", 1, 3)], 0.9),
        ([("wide", 0, 3)], 0.5),
        ([("left", 0, 2), ("first", 3, 5)], 0.9),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "MİT license",
        "mit_LICENSE " * 5000,
        f"{generate_prose(1, 50_000)} Apache License",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts * 2, [None] * 2 * len(texts)), "labels", "score"
    )
    rows = scan_licenses(docs).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert [row[name] for name in BASE_COLUMNS] == reference_scan(row.text)
        assert (row.labels, row.score > 0) == (row.base_labels, row.n_base > 0)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_finds_phrases_without_python_udfs_or_shuffles(
    spark, corpus_dir, corpus_texts
):
    result = queries.document_licenses(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    for row in result.collect():
        assert [row[name] for name in BASE_COLUMNS] == reference_scan(
            corpus_texts[row.doc_id]
        )
