import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql
from tripyard.llm import duckdb_sql, queries, substring_dedup
from tripyard.llm.reference_shards import MatchResult, Passage
from tripyard.llm.substring_dedup import remove_repeated_spans
from tripyard.llm.suffix_automaton import NO_MATCH, SuffixAutomaton
from tripyard.operators import frames


def assert_matches_brute_force(result, texts, window):
    def ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(ngram for text in texts for ngram in ngrams(split_words(text)))
    rows = result.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        words = split_words(row.text)
        starts = [i for i, ngram in enumerate(ngrams(words)) if counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert row.kept_text == " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        assert len(row.removed_spans) == sum(i - 1 not in removed for i in removed)


@given(st.text("ab", max_size=30), st.text("abc", max_size=30))
def test_suffix_automaton_matches_naive_substring_search(reference, query):
    automaton = SuffixAutomaton(3)
    for i, end in enumerate(automaton.add(reference)):
        assert (end != NO_MATCH) == (
            i >= 2 and reference[i - 2 : i + 1] in reference[:i]
        )
    for i, end in enumerate(automaton.match(query)):
        ngram = query[max(i - 2, 0) : i + 1]
        assert (end != NO_MATCH) == (i >= 2 and ngram in reference)
        assert end == NO_MATCH or reference[end - 2 : end + 1] == ngram


@pytest.mark.parametrize(
    ("window", "shard_words", "broadcast_rows", "broadcast_bytes"),
    [(9, 16, 0, 0), (8, 16, 10**6, 600), (7, 1000, 10**6, 10**6)],
    ids=["nothing broadcast", "some shards broadcast", "all broadcast"],
)
def test_dedup_matches_brute_force_on_random_text(
    spark, monkeypatch, window, shard_words, broadcast_rows, broadcast_bytes
):
    for module in (frames, substring_dedup):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abcd", [4, 3, 2, 1], k=rng.randrange(80)))
        for _ in range(60)
    ]
    result = remove_repeated_spans(
        documents(spark, texts), window, shard_words, broadcast_bytes
    )
    assert_matches_brute_force(result, texts, window)


def test_broadcasts_hottest_shard_within_size_limit(spark, monkeypatch):
    hot_text, rare_text = (" ".join(generate_words(seed, 35)) for seed in (1, 2))
    texts = [hot_text + " " * n for n in range(20)] + [
        rare_text + " " * n for n in range(2)
    ]
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    max_bytes = len(hot_text.encode()) + len(rare_text.encode()) - 1
    result = remove_repeated_spans(documents(spark, texts), broadcast_bytes=max_bytes)
    assert_matches_brute_force(result, texts, 35)
    (shard,) = broadcast_values[0].values()
    assert list(shard.stream(Passage(0, True, 7, 0, hot_text), set())) == [
        MatchResult(7, 0, 35)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_removes_hot_passage_among_edge_case_long_and_duplicate_rows(
    spark, broadcast_bytes
):
    hot_words = generate_words(1, 35)
    short_words = generate_words(2, 34)
    repeated_words = generate_words(3, 50)
    word_lists = [
        [f"before{n}", *(hot_words if n % 2 else short_words), f"after{n % 6}"]
        for n in range(60)
    ]
    word_lists += [
        repeated_words + ["between"] + repeated_words,
        generate_words(4, 40_000) + hot_words,
        *[generate_words(5, 40)] * 2,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, word_lists),
        "\t\n".join(hot_words),
        " ".join(hot_words).upper(),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)),
        "removed_spans",
        "n_words",
        "start",
    )
    result = remove_repeated_spans(
        docs, shard_words=200, broadcast_bytes=broadcast_bytes
    )
    assert_matches_brute_force(result, texts, 35)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir, corpus_views):
    result = queries.repeated_span_removal(spark, corpus_dir)
    assert_matches_sql(result, corpus_views, duckdb_sql.WORDS_IN_REPEATED_WINDOWS)
