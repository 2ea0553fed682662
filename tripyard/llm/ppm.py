"""Byte-level prediction by partial matching, pretrained on a corpus (PPMC; Moffat, 1990).

Each byte is predicted from the longest context. If it was never seen in that context, the model
emits an escape, weighted by the number of distinct bytes seen there, and backs off to the next
shorter context with those bytes excluded. Below the empty context, it falls back to a uniform
distribution over the remaining bytes.

The context trie is stored as one table per depth. Each entry packs the context bytes followed by
the predicted byte into an integer, so masking off the oldest byte gives its parent. A node has at
most 256 entries and an entry at most 256 children, so no step has a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm import arrays
from tripyard.llm.token_scoring import TokenModel, count_tokens
from tripyard.storage.scratch import materialize

MAX_ORDER = 6
ALPHABET_SIZE = 256
# UTF-8 never uses this byte. It pads the initial contexts and marks the end of a text.
BOUNDARY_BYTE = 0xFF


def train_ppm_model(
    docs: DataFrame, train_filter: Column, order: int = 4
) -> TokenModel:
    """Train a model with contexts of up to `order` bytes on all rows matching `train_filter`.

    The model assigns a log probability to every byte of `docs` (with ASCII lowercased) and to one
    end marker per text; `score_texts` sums the code lengths. A null text is treated as empty, a
    null filter value as false, and duplicate rows are each counted. With no training data, every
    byte has probability 1/256.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    tokenize = partial(_encode_byte_ngrams, order=order)
    leaves = count_tokens(docs, tokenize, train_filter)
    trie = _aggregate_trie_counts(leaves, order)

    entries = None
    for depth in range(order + 1):
        entries = _with_weights(trie.filter(F.col("depth") == depth), entries, depth)
    log10p = F.log10(F.col("weight") / F.col("mass")).alias("log10p")
    table = materialize(
        entries.select("token", "uses", "count", log10p), "code-lengths"
    )
    return TokenModel(tokenize, table, table.agg(F.sum("count")).first()[0] or 0)


def _encode_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_ragged_bytes(pc.ascii_lower(texts))
    terminated = np.insert(data, offsets[1:], BOUNDARY_BYTE)
    offsets = arrays.lengths_to_offsets(np.diff(offsets) + 1)
    padded = np.concatenate([np.full(order, BOUNDARY_BYTE, np.uint8), terminated])
    tokens = arrays.uint64_windows(padded, ">")[: len(terminated)] >> np.uint64(
        8 * (7 - order)
    )
    tokens = tokens.view(np.int64)
    # A text's initial contexts overlap the previous text. Setting all bits of the overlapping bytes
    # turns them into BOUNDARY_BYTE.
    for position in range(order):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        tokens[indices] |= ALPHABET_SIZE ** (order + 1) - ALPHABET_SIZE ** (
            position + 1
        )
    return tokens, offsets


def _ancestor_token(depth: int) -> Column:
    return F.col("token").bitwiseAND(ALPHABET_SIZE ** (depth + 1) - 1)


def _aggregate_trie_counts(leaves: DataFrame, order: int) -> DataFrame:
    path = F.array(*map(_ancestor_token, range(order + 1)))
    entries = leaves.select("uses", "count", F.posexplode(path).alias("depth", "token"))
    sums = (F.sum(name).alias(name) for name in ("uses", "count"))
    return materialize(entries.groupBy("depth", "token").agg(*sums), "trie")


def _with_weights(
    entries: DataFrame, parents: DataFrame | None, depth: int
) -> DataFrame:
    """Add each entry's `weight` and its context's total `mass`; its probability is their ratio.

    An unseen byte gets a share of the escape weight proportional to its weight in the parent, after
    excluding the bytes seen in this context from the parent's mass. An unseen context escapes with
    probability 1.
    """
    if parents is None:
        joined = entries.withColumns(
            {"parent_weight": F.lit(1.0), "parent_mass": F.lit(ALPHABET_SIZE)}
        )
    else:
        renames = {"token": "parent", "weight": "parent_weight", "mass": "parent_mass"}
        parents = parents.select(*renames).withColumnsRenamed(renames)
        if ALPHABET_SIZE**depth <= 1 << 16:
            parents = F.broadcast(parents)
        joined = entries.join(parents, _ancestor_token(depth - 1) == F.col("parent"))

    context_window = Window.partitionBy(F.shiftright("token", 8))
    is_seen = F.col("count") > 0
    escape_weight = F.greatest(F.count_if(is_seen).over(context_window), F.lit(1))
    excluded_mass = F.sum(F.when(is_seen, F.col("parent_weight")).otherwise(0)).over(
        context_window
    )
    backoff_prob = F.try_divide("parent_weight", F.col("parent_mass") - excluded_mass)
    return joined.withColumns(
        {
            "weight": F.when(is_seen, F.col("count")).otherwise(
                escape_weight * backoff_prob
            ),
            "mass": F.sum("count").over(context_window) + escape_weight,
        }
    )
