import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tripyard.llm import bpe, queries
from tripyard.llm.aho_corasick import NO_MATCH, AhoCorasick
from tripyard.session import create_local_dataframe

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "a",
    "the",
    "é",
    "00",
    "=",
    ".",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    tokenizer = json.loads(Path(bpe.default_tokenizer_path()).read_bytes())
    return bpe.BacktrackingEncoder(tokenizer), bpe.OffsetTable(tokenizer)


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5), min_size=1),
    st.text("abc", min_size=1),
)
def test_aho_corasick_finds_longest_match_across_lanes(patterns, text):
    patterns, text = sorted(patterns, key=len, reverse=True), (text * 600)[:600]
    symbols = np.frombuffer(text.encode(), np.uint8)
    assert AhoCorasick(patterns).longest_matches(symbols, np.array([0])).tolist() == [
        next(
            (n for n, pattern in enumerate(patterns) if text.endswith(pattern, 0, end)),
            NO_MATCH,
        )
        for end in range(1, len(text) + 1)
    ]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_tokenizers_library_and_round_trip(library, codec, texts):
    encoder, decoder = codec
    ids = encoder.encode(pa.array(texts))
    assert ids.tolist() == [library.encode(text).ids for text in texts]
    assert decoder.decode(ids).tolist() == [text.encode() for text in texts]


def test_handles_edge_case_rows_and_conflicting_columns(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a՘b",
        "-" * 5001,
        " " * 5000,
        generate_prose(1, 30_000).replace(" ", ""),
        "one",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "token_ids", "decoded_text"
    )
    rows = bpe.with_decoded_text(bpe.with_token_ids(docs)).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.token_ids == library.encode(row.text or "").ids
        assert (row.n_tokens, row.decoded_text) == (len(row.token_ids), row.text or "")


def test_decode_handles_invalid_ids_and_partial_characters(spark, library):
    partial_char_ids = library.encode("😀").ids[:1] + library.encode("a").ids
    id_lists = [None, [], [None, -1, 10**6, 64], partial_char_ids]
    rows = bpe.with_decoded_text(
        create_local_dataframe(spark, zip(id_lists), "token_ids array<int>")
    ).collect()
    assert [row.decoded_text for row in rows] == [
        "",
        "",
        "a",
        library.decode(partial_char_ids),
    ]


def test_handles_empty_input(spark):
    assert bpe.with_token_ids(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    path = Path(bpe.default_tokenizer_path()).with_name("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.with_token_ids(documents(spark, []), str(path))


def test_query_matches_tokenizers_library(spark, corpus_dir, corpus_texts, library):
    for row in queries.token_round_trip(spark, corpus_dir).collect():
        ids = np.array(library.encode(text := corpus_texts[row.doc_id]).ids, "<u4")
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
