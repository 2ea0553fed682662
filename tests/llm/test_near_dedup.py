import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tripyard.llm import queries
from tripyard.llm.alignment import is_within_edit_distance
from tripyard.llm.near_dedup import drop_near_duplicates, with_copy_classes
from tripyard.llm.order_minhash import OrderMinHash
from tripyard.llm.private_shingles import private_shingle_counts
from tripyard.session import create_local_dataframe


def edit_distance(left, right):
    row = offsets = np.arange(len(right) + 1)
    for i, item in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_clusters(texts):
    words_by_id = {
        doc_id: split_words(text.encode().lower().decode())
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: np.array(
            [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        )
        for doc_id, words in words_by_id.items()
    }
    counts = {doc_id: Counter(hashes.tolist()) for doc_id, hashes in shingles.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_len, max_len = sorted([len(shingles[a]), len(shingles[b])])
        if (
            b in clusters[a]
            or 5 * min_len < 4 * max_len
            or counts[a].keys().isdisjoint(counts[b])
        ):
            continue
        is_candidate = 5 * (counts[a] & counts[b]).total() >= 4 * max_len
        if is_candidate and 5 * edit_distance(shingles[a], shingles[b]) <= max_len:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {
        doc_id: (min(members), len(members)) for doc_id, members in clusters.items()
    }


def collect_clusters(df):
    return {row.doc_id: (row.class_id, row.class_size) for row in df.collect()}


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{i}"]
    return words


SEQUENCES = st.lists(st.integers(0, 2), max_size=25).map(
    lambda items: np.array(items, np.int64)
)


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 20))
def test_banded_alignment_matches_full_edit_distance(left, right, limit):
    assert is_within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = generate_words(0, 1200)
    variants = [
        words,
        apply_random_edits(words, 3, 1),
        words[800:] + words[400:800] + words[:400],
        words * 3,
    ]
    sketches = OrderMinHash(sketches=200).sketch(
        pa.array([" ".join(variant) for variant in variants])
    )
    original, *others = map(set, sketches["buckets"].tolist())
    edited, reordered, repeated = (len(original & other) / 200 for other in others)
    assert edited > 0.85 and reordered < 0.25 and repeated < 0.1


def test_counts_shingles_unique_to_one_text_across_partitions(spark):
    rows = [
        (node, text, 10**6)
        for node, text in enumerate(["a b c", "b c d e", "c", "e e f"])
    ]
    texts = create_local_dataframe(
        spark, rows, "node bigint, text string, shingles bigint"
    ).repartition(3)
    counts = private_shingle_counts(texts, OrderMinHash(shingle_words=1))
    assert dict(counts.collect()) == {0: 1, 1: 1, 3: 2}


@pytest.mark.parametrize("tile_texts", [4, 128])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_texts):
    base, shared_prefix, chain = (generate_words(seed, 100) for seed in range(3))
    texts = [apply_random_edits(base, 2 + seed % 3, seed) for seed in range(40)] + [
        apply_random_edits(base, 1, 99)
    ]
    texts += [shared_prefix + generate_words(seed, 40) for seed in range(10, 40)]
    texts += [apply_random_edits(texts[-1], 2, 7)] + [
        chain := apply_random_edits(chain, 3, seed) for seed in range(50, 60)
    ]
    texts = [" ".join(words) for words in texts + [chain] * 40]
    result = with_copy_classes(documents(spark, texts), tile_texts=tile_texts)
    assert collect_clusters(result) == brute_force_clusters(dict(enumerate(texts)))


def test_keeps_one_row_per_cluster_on_edge_case_rows(spark):
    long_doc = generate_words(1, 200_000)
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "Two words"), (4, "Two words"), (5, "two  WORDS"), (None, "two words")],
        *[(None, "no id"), (None, "no id"), (4, "same id, other text")],
        *[
            (7, " ".join(long_doc)),
            (8, " ".join(apply_random_edits(long_doc, 20, 1))),
            (9, " ".join(long_doc[:100_000])),
        ],
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "_class", "_digest", "row", "node", "class_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = [(row.doc_id, row.text) for row in deduplicated.collect()]
    assert sorted(map(rows.index, actual)) == [0, 3, 7, 9, 10, 12]


def test_handles_empty_input(spark):
    assert (
        with_copy_classes(
            with_conflicting_columns(documents(spark, []), "class_id")
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    result = queries.near_copy_classes(spark, corpus_dir)
    assert collect_clusters(result) == brute_force_clusters(corpus_texts)
