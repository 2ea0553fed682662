import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tripyard.llm import queries
from tripyard.llm.ppm import train_ppm_model
from tripyard.llm.token_scoring import score_texts, unigram_model


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def iter_contexts(text, order):
    data = b"\xff" * order + to_lowercase_bytes(text) + b"\xff"
    for i in range(order, len(data)):
        yield [data[i - size : i] for size in range(order, -1, -1)], data[i]


def reference_ppm_scores(train_texts, texts, order):
    trie = defaultdict(Counter)
    for suffixes, byte in (
        step for text in train_texts for step in iter_contexts(text, order)
    ):
        for context in suffixes:
            trie[context][byte] += 1

    def probability(suffixes, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(trie.get, suffixes)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, set(counts)
        return escape_prob / (256 - len(excluded))

    return [
        sum(math.log10(probability(*step)) for step in iter_contexts(text, order))
        for text in texts
    ]


def reference_unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*split_words(to_lowercase_bytes(text).decode()), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    freqs_per_text = ([counts[token] for token in tokenize(text)] for text in texts)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            pytest.approx(sum(math.log10((n + 1) / total) for n in freqs)),
        )
        for freqs in freqs_per_text
    ]


@pytest.mark.parametrize(("order", "max_broadcast"), [(4, 50), (1, 10**6)])
def test_scores_match_reference_on_edge_case_rows(spark, order, max_broadcast):
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 500),
        generate_prose(2),
        generate_prose(2),
        "w" * 40 + "1",
    ]
    texts = [
        *train_texts,
        generate_prose(3),
        "Quite unseen ßytes",
        "w" * 40 + "2",
        None,
        "no id",
    ]
    ids = [*range(9), 9, 9, *range(11, len(texts) - 1), None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "ppm", "learns", "token", "_row"
    )
    is_train = F.col("doc_id") < len(train_texts)
    models = {
        "ppm": train_ppm_model(docs, is_train, order),
        "words": unigram_model(docs, is_train),
    }
    rows = collect_sorted_by_id(score_texts(docs, models, max_broadcast))
    assert [row.ppm.log10p for row in rows] == pytest.approx(
        reference_ppm_scores(train_texts, texts, order)
    )
    assert [tuple(row.words) for row in rows] == reference_unigram_scores(
        train_texts, texts
    )


@pytest.mark.parametrize("texts", [[], ["abc"]])
def test_empty_training_set_gives_uniform_byte_distribution(spark, texts):
    docs = documents(spark, texts)
    rows = score_texts(docs, {"ppm": train_ppm_model(docs, F.lit(False), 1)}).collect()
    assert [row.ppm.log10p for row in rows] == pytest.approx(
        [-4 * math.log10(256)] * len(texts)
    )


def test_query_matches_reference_and_compresses_held_out_texts(
    spark, corpus_dir, corpus_texts
):
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    train_texts = [corpus_texts[row.doc_id] for row in rows if not row.held_out]
    expected = reference_unigram_scores(
        train_texts, [corpus_texts[row.doc_id] for row in rows]
    )
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == expected
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out_bpb = [row.bits_per_byte for row in rows if row.held_out]
    assert sum(held_out_bpb) / len(held_out_bpb) < 3
