"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is, so the encoder never
replays merges. It takes the longest token at each position, checks it against the previous token,
and falls back to shorter ones. Dead-end positions are never retried, so it runs in linear time
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

import json
import os
import re
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tripyard.llm import arrays
from tripyard.llm.aho_corasick import NO_MATCH, AhoCorasick
from tripyard.llm.corpus import prepare_workers, with_text_columns

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The pattern byte-level tokenizers use to split text into pieces before applying merges.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_NUM_BYTE_TOKENS = 256
_IS_ASCII_LETTER = np.array(
    [bytes([byte]).isalpha() for byte in range(_NUM_BYTE_TOKENS)]
)
# End-of-piece sentinel. Lower code points represent bytes, and higher ones special tokens.
_PIECE_END = chr(_NUM_BYTE_TOKENS)
_NO_TOKEN = NO_MATCH
_PAIR_CACHE_SLOTS = 1 << 21
_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_BYTES = 48


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


def with_token_ids(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize `text` and add `token_ids` and `n_tokens`, matching the tokenizers library.

    No special tokens are inserted and no padding or truncation is applied. Special tokens in the
    text map to their ids. With `packed`, the ids are a binary value of little-endian 32-bit
    integers (the format trainers read) instead of a list. `decode` also adds `decoded_text` in the
    same pass.

    Null or empty text yields no tokens, and duplicate rows get identical tokens. Other columns pass
    through unless an output column has the same name. The vocabulary is broadcast, so only the
    driver needs the file.
    """
    tokenizer = _read_tokenizer(tokenizer_path)
    sc = docs.sparkSession.sparkContext
    broadcast_codec = sc.broadcast(
        (BacktrackingEncoder(tokenizer), OffsetTable(tokenizer))
    )

    def encode(texts: pa.Array) -> dict:
        encoder, decoder = broadcast_codec.value
        token_ids = encoder.encode(texts)
        return {
            "token_ids": _pack_token_ids(token_ids) if packed else token_ids,
            "n_tokens": token_ids.value_lengths(),
            "decoded_text": decode and decoder.decode(token_ids),
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return with_text_columns(
        docs, encode, schema + (", decoded_text string" if decode else "")
    )


def with_decoded_text(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace `decoded_text` by decoding `token_ids`, including special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(
        OffsetTable(_read_tokenizer(tokenizer_path))
    )

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return decoder.value.decode(token_ids)

    return df.withColumn(
        "decoded_text", F.make_valid_utf8(decode("token_ids").cast("string"))
    )


def _pack_token_ids(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.values.to_numpy().astype("<u4")
    byte_offsets = token_ids.offsets.to_numpy().astype(np.int64) * ids.itemsize
    return arrays.string_array(ids.view(np.uint8), byte_offsets)


def _read_tokenizer(path: str | None) -> dict:
    path = path or default_tokenizer_path()
    tokenizer = json.loads(Path(path).read_bytes())
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_plain = not (tokenizer["normalizer"] or pre_tokenizer.get("add_prefix_space"))
    if not (
        is_plain
        and pre_tokenizer.get("type") == "ByteLevel"
        and tokenizer["model"]["type"] == "BPE"
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def _build_byte_level_mapping() -> dict[int, int]:
    """Map vocabulary code points from 256 up to the space and non-printable bytes they escape."""
    escaped_bytes = [
        byte
        for byte in range(_NUM_BYTE_TOKENS)
        if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {_NUM_BYTE_TOKENS + index: byte for index, byte in enumerate(escaped_bytes)}


def _pretokenize(text: str) -> list[str]:
    """Split text into pieces, deferring to the tokenizer's Unicode tables for newer characters."""
    if text.isascii() or text.lstrip().isprintable():
        return PRETOKENIZE_PATTERN.findall(text)
    pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pieces]


class OffsetTable:
    """Decoding table that stores all token bytes in one buffer, with a start offset per id."""

    def __init__(self, tokenizer: dict):
        byte_mapping = _build_byte_level_mapping()
        bytes_by_id = {
            token_id: token.translate(byte_mapping).encode("latin-1")
            for token, token_id in tokenizer["model"]["vocab"].items()
        } | {
            token["id"]: token["content"].encode()
            for token in tokenizer["added_tokens"]
        }
        self._unknown = max(bytes_by_id) + 1
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = arrays.lengths_to_offsets([len(token) for token in tokens])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        tokens = arrays.string_array(self._data, self._offsets)
        decoded = []
        for batch in arrays.bounded_slices(counts, 1 << 20):
            ids = token_ids[batch].flatten().fill_null(self._unknown).to_numpy()
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown), ids, self._unknown
            )
            data, offsets = arrays.to_ragged_bytes(tokens.take(lookup_ids))
            texts = arrays.string_array(
                data, offsets[arrays.lengths_to_offsets(counts[batch])]
            )
            decoded.append(texts.cast(pa.binary()))
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()


class _TokenPairCache:
    """Lazily populated cache of whether two tokens can be adjacent in a BPE encoding.

    Tokens are identified by rank: byte tokens first, then one per merge in merge order. The cache
    is fixed-size and direct-mapped, so a new pair evicts the previous entry in its slot.
    """

    def __init__(self, merges: list[tuple[int, int]]):
        self._halves = merges
        self._merged = {
            pair: rank for rank, pair in enumerate(merges, _NUM_BYTE_TOKENS)
        }
        self._entries = np.full(_PAIR_CACHE_SLOTS, -1)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 31 | right
        slots = arrays.mix64(pairs.view(np.uint64)).view(np.int64) & (
            _PAIR_CACHE_SLOTS - 1
        )
        entries = self._entries[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            is_compatible = [
                self._never_merge(*divmod(pair, 1 << 31))
                for pair in unique_pairs.tolist()
            ]
            self._entries[slots[misses]] = entries[misses] = (
                unique_pairs << 1 | is_compatible
            )[inverse]
        return entries & 1 == 1

    def _never_merge(self, left: int, right: int) -> bool:
        """Undo merges at the boundary, latest first, checking no merge across it takes priority."""
        rank_limit = _NUM_BYTE_TOKENS + len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit = left
                left = self._halves[left - _NUM_BYTE_TOKENS][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._halves[right - _NUM_BYTE_TOKENS][0]
        return False


class BacktrackingEncoder:
    """BPE encoder for text columns. Internally, bytes are Latin-1 strings and tokens are ranks."""

    def __init__(self, tokenizer: dict):
        byte_mapping = _build_byte_level_mapping()
        model = tokenizer["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (left.translate(byte_mapping), right.translate(byte_mapping))
            for left, right in pairs
        ]
        tokens = [*map(chr, range(_NUM_BYTE_TOKENS)), *map("".join, merges)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        ids = {
            token.translate(byte_mapping): token_id
            for token, token_id in model["vocab"].items()
        }

        def longest_proper_prefix(token: str) -> int:
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            return next(
                (ranks[prefix] for prefix in prefixes if prefix in ranks), _NO_TOKEN
            )

        added_tokens = sorted(
            tokenizer["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._special = {
            token["content"]: chr(n)
            for n, token in enumerate(added_tokens, _NUM_BYTE_TOKENS + 1)
        }
        special_pattern = "|".join(map(re.escape, self._special)) or "(?!)"
        self._at_special = re.compile(f"({special_pattern})")
        if any(
            content.isalpha() or re.search(r"\s", content) for content in self._special
        ):
            raise ValueError(
                "a special token must be neither a plain word nor hold white space"
            )
        self._ids = np.array(
            [*map(ids.get, tokens), *(token["id"] for token in added_tokens)], np.int32
        )
        tokens += self._special.values()
        self._lengths = np.array([*map(len, tokens)])
        self._shorter = np.array([*map(longest_proper_prefix, tokens)])
        self._pairs = _TokenPairCache(
            [(ranks[left], ranks[right]) for left, right in merges]
        )
        self._encoded_words: dict[bytes, bytes] = {}
        # Matching in reverse makes the automaton report the tokens that start at each position.
        self._automaton = AhoCorasick([token[::-1] for token in tokens])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, bounds = arrays.to_ragged_bytes(texts)
        split_points = self._safe_cuts(data, bounds)
        binary_type = pa.large_binary()
        words = (
            arrays.string_array(data, split_points)
            .cast(binary_type)
            .dictionary_encode()
        )
        encoded = pa.array(
            self._remembered(words.dictionary.to_numpy(zero_copy_only=False)),
            binary_type,
        )
        packed, offsets = arrays.to_ragged_bytes(encoded.take(words.indices))
        text_offsets = (
            offsets[np.searchsorted(split_points, bounds)] // self._ids.itemsize
        )
        return arrays.list_array(packed.view(np.int32), text_offsets)

    def _safe_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return byte offsets that start a piece regardless of the surrounding context.

        Splits fall at the last whitespace before a word and at punctuation that follows a letter.
        """
        can_start_word = np.arange(_NUM_BYTE_TOKENS) > 0x20
        can_start_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self._special),
            ]
        ] = False
        space_indices = np.flatnonzero(arrays.is_space(data[:-1]))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices[can_start_word[data[space_indices + 1]]]] = True
        for punctuation in set(b".,;:!?").difference("".join(self._special).encode()):
            prev_indices = np.flatnonzero(data[1:] == punctuation)
            is_boundary[prev_indices[_IS_ASCII_LETTER[data[prev_indices]]] + 1] = True
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _remembered(self, words: np.ndarray) -> np.ndarray:
        """Return the packed token ids of each word, reusing cached results from recent chunks."""
        encoded = np.fromiter(map(self._encoded_words.get, words), object, len(words))
        if len(misses := np.flatnonzero(np.equal(encoded, None))):
            encoded[misses] = self._encode_words(words[misses])
            if len(self._encoded_words) + len(misses) > _MAX_CACHED_WORDS:
                self._encoded_words.clear()
            is_cacheable = (
                len(word) <= _MAX_CACHED_WORD_BYTES for word in words[misses]
            )
            self._encoded_words.update(
                compress(zip(words[misses], encoded[misses]), is_cacheable)
            )
        return encoded

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        pretokenized = [*map(self._as_pieces, words)]
        token_by_end = self._backtrack("".join(pretokenized))
        ends = np.flatnonzero(token_by_end != _NO_TOKEN)
        ids = self._ids[token_by_end[ends]]
        byte_offsets = (
            np.searchsorted(ends, arrays.lengths_to_offsets([*map(len, pretokenized)]))
            * ids.itemsize
        )
        packed = arrays.string_array(ids.view(np.uint8), byte_offsets).cast(
            pa.large_binary()
        )
        return packed.to_numpy(zero_copy_only=False)

    def _as_pieces(self, word: bytes) -> str:
        """Split into `_PIECE_END`-terminated pieces, one character per byte or special token."""
        text = word.decode(errors="replace")
        if text.removeprefix(" ").isalpha():
            return word.decode("latin-1") + _PIECE_END
        pieces = []
        for part in self._at_special.split(text):
            if part in self._special:
                pieces.append(self._special[part])
            else:
                pieces += [
                    piece.encode().decode("latin-1") for piece in _pretokenize(part)
                ]
        return _PIECE_END.join(pieces) + _PIECE_END

    def _longest_tokens(self, pieces: str) -> np.ndarray:
        """Return the longest token that starts at each position."""
        reversed_chars = np.frombuffer(pieces.encode("utf-16-le"), "<u2")[::-1]
        starts = np.flatnonzero(reversed_chars == ord(_PIECE_END))
        return self._automaton.longest_matches(reversed_chars, starts)[::-1]

    def _backtrack(self, pieces: str) -> np.ndarray:
        """Return the token that ends at each position. Each step is vectorized across all pieces.

        A piece advances past a valid token, or otherwise tries a shorter one. If none is left, its
        position is marked as a dead end and it backtracks over the previous token.
        """
        longest = self._longest_tokens(pieces)
        token_by_end = np.full(len(pieces), _NO_TOKEN)
        is_dead_end = np.zeros(len(pieces), bool)
        position = np.flatnonzero(np.roll(longest, 1) == _NO_TOKEN)
        token = longest[position]
        while len(token):
            prev_token = token_by_end[position]
            end = position + self._lengths[token]
            is_valid = ~is_dead_end[end]
            to_check = np.flatnonzero(is_valid & (prev_token != _NO_TOKEN))
            is_valid[to_check] = self._pairs.compatible(
                prev_token[to_check], token[to_check]
            )
            token_by_end[end[is_valid]] = token[is_valid]
            position = np.where(is_valid, end, position)
            token = np.where(is_valid, longest[end], self._shorter[token])

            if len(exhausted := np.flatnonzero(~is_valid & (token == _NO_TOKEN))):
                is_dead_end[position[exhausted]], token_by_end[position[exhausted]] = (
                    True,
                    _NO_TOKEN,
                )
                token[exhausted] = prev_token[exhausted]
                position[exhausted] -= self._lengths[token[exhausted]]
            is_active = token != _NO_TOKEN
            position = position[is_active]
            token = token[is_active]
        return token_by_end
