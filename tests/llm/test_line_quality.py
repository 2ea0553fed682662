from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tripyard.llm import queries
from tripyard.llm.line_quality import LINE_RULES, METRIC_COLUMNS, clean_lines

BAD_LINES = {
    "navigation": "Home | News | Sport | Contact.",
    "boilerplate": "This site uses cookies.",
    "noisy": "win$$$ now### free***.",
    "shouting": "THE BEST OFFER OF THE YEAR.",
    "unpunctuated": "tags spring garden flowers",
}


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_each_rule_removes_matching_line_and_keeps_document(spark):
    texts = [
        f"{line}\n{generate_prose(1)}\n\n{generate_prose(2)}"
        for line in BAD_LINES.values()
    ]
    for rule, row in zip(
        BAD_LINES,
        collect_sorted_by_id(clean_lines(documents(spark, texts))),
        strict=True,
    ):
        assert (
            row.clean_text == f"{generate_prose(1)}\n\n{generate_prose(2)}" and row.kept
        )
        assert [row[f"{name}_lines"] for name in LINE_RULES] == [
            name == rule for name in LINE_RULES
        ]


def test_rejects_document_when_removed_word_ratio_exceeds_threshold(spark):
    menus = [" ".join(f"entry{n}" for n in range(count)) for count in (30, 31)]
    rows = collect_sorted_by_id(
        clean_lines(
            documents(spark, [f"{generate_prose(1, 70)}\n{menu}" for menu in menus])
        )
    )
    assert [(row.lost_words, row.base_failed, row.kept) for row in rows] == [
        (30, False, True),
        (31, False, False),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(3, 250_000),
        generate_prose(4),
        generate_prose(4),
        generate_prose(5),
    ]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    rows = collect_sorted_by_id(
        clean_lines(
            with_conflicting_columns(documents(spark, texts, ids), "n_words", "KEPT")
        )
    )
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == [
        *map(measures, texts)
    ]
    assert [row.kept for row in rows[:8] + rows[-3:]] == [False] * 8 + [True] * 3
    assert {row["odd.name"] for row in rows} == {"clash"}


def test_handles_empty_input(spark):
    assert clean_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_metrics_and_labels(
    spark, corpus_dir, corpus_texts, corpus_views
):
    rows = {
        row.doc_id: row for row in queries.document_quality(spark, corpus_dir).collect()
    }
    for doc_id, text in corpus_texts.items():
        num_words, *_, num_repeated = expected = measures(text)
        assert [rows[doc_id][name] for name in METRIC_COLUMNS] == expected
        assert rows[doc_id].base_failed == (
            num_words < 50 or 2 * num_repeated > num_words
        )
    labels = corpus_views.execute("SELECT doc_id, quality FROM labels").fetchall()
    correct = [
        rows[doc_id].kept == label
        for doc_id, label in labels
        if not rows[doc_id].base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)
