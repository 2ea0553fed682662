"""Count corpus tokens and score texts using a table of token probabilities.

The table grows with the corpus, so it stays a DataFrame. Only a bounded number of the most frequent
tokens are broadcast and looked up during the scan. All other tokens are joined with the table, so
the broadcast limit does not affect the scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm import arrays
from tripyard.llm.arrays import Words
from tripyard.llm.corpus import portions, prepare_workers, with_text_columns
from tripyard.storage.scratch import materialize

# Converts texts to a ragged array of 64-bit tokens.
Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_TOKENS = 1 << 20
_MAX_PENDING_COUNTS = 1 << 21
_END_OF_TEXT = 0


@dataclass(frozen=True)
class TokenModel:
    """A tokenizer and its token probability table.

    `table` holds each `token` with its corpus frequency (`uses`), training `count` and `log10p`.
    """

    tokenize: Tokenize
    table: DataFrame
    train_tokens: int


def count_tokens(
    docs: DataFrame, tokenize: Tokenize, train_filter: Column
) -> DataFrame:
    """Count each `token` in all texts (`uses`) and in the training texts (`count`)."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(counts).group_by("token", use_threads=False)
        sums = groups.aggregate([("uses", "sum"), ("count", "sum")])
        return sums.rename_columns({"uses_sum": "uses", "count_sum": "count"})

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for is_train in (True, False):
            for texts in portions(
                batch["text"].filter(pc.equal(batch["learns"], is_train))
            ):
                tokens, frequencies = np.unique(tokenize(texts)[0], return_counts=True)
                yield pa.table(
                    {
                        "token": tokens,
                        "uses": frequencies,
                        "count": frequencies * is_train,
                    }
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for counts in (counts for batch in batches for counts in count_batch(batch)):
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending).to_batches(1 << 16)
                pending.clear()
            pending.append(counts)
        if pending:
            yield from merge_counts(pending).to_batches(1 << 16)

    prepare_workers(docs.sparkSession)
    flagged_docs = docs.select(
        "text", F.coalesce(train_filter, F.lit(False)).alias("learns")
    )
    partial_counts = flagged_docs.mapInArrow(
        count_partition, "token bigint, uses bigint, count bigint"
    )
    totals = partial_counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("uses", "count"))
    )
    return materialize(totals, "tokens")


def unigram_model(docs: DataFrame, train_filter: Column) -> TokenModel:
    """Train a word unigram model with add-one smoothing.

    Words are ASCII-lowercased, and an end-of-text token is appended to each text.
    """
    counts = count_tokens(docs, _tokenize_with_end_token, train_filter)
    total, vocab_size = counts.agg(
        F.sum("count"), F.count_if(F.col("count") > 0)
    ).first()
    log10p = F.log10((F.col("count") + 1) / ((total or 0) + vocab_size + 1))
    return TokenModel(
        _tokenize_with_end_token, counts.withColumn("log10p", log10p), total or 0
    )


def _tokenize_with_end_token(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return tokens, arrays.lengths_to_offsets(words.counts + 1)


def score_texts(
    docs: DataFrame,
    models: dict[str, TokenModel],
    max_broadcast: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return `doc_id` and a struct of `tokens`, `known` and `log10p` named after each model.

    The models must be built from these same documents. `known` counts the tokens seen in training.
    The output has one row per input row, including duplicates and null ids. Null text is scored as
    an empty string, and other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    thresholds = {
        name: _broadcast_frequency_threshold(model.table, max_broadcast)
        for name, model in models.items()
    }
    lookups = {
        name: sc.broadcast(_CommonTokens(model, thresholds[name]))
        for name, model in models.items()
    }
    partial_schema = (
        "struct<tokens bigint, known bigint, log10p double, rare array<bigint>>"
    )
    partial_scores = with_text_columns(
        docs.select("doc_id", "text"),
        lambda texts: {
            name: lookup.value.score(texts) for name, lookup in lookups.items()
        },
        ", ".join(f"{name} {partial_schema}" for name in models),
    )
    indexed_scores = partial_scores.drop("text").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    scores = common_scores = materialize(indexed_scores, "scores")
    for name, model in models.items():
        if thresholds[name]:
            rare_tokens = model.table.where(F.col("uses") < thresholds[name])
            scores = _add_rare_token_scores(scores, common_scores, name, rare_tokens)
    return scores.select(
        "doc_id", *(F.col(name).dropFields("rare").alias(name) for name in models)
    )


def _broadcast_frequency_threshold(table: DataFrame, limit: int) -> int:
    """Return the lowest power-of-two `uses` cutoff met by at most `limit` tokens; 0 if all fit."""
    histogram = table.groupBy(F.length(F.bin("uses")).alias("bits")).count().collect()
    for bits, num_tokens in sorted(histogram, reverse=True):
        limit -= num_tokens
        if limit < 0:
            return 1 << bits
    return 0


def _add_rare_token_scores(
    scores: DataFrame, common_scores: DataFrame, name: str, table: DataFrame
) -> DataFrame:
    rare_scores = (
        common_scores.select("_row", F.explode(f"{name}.rare").alias("token"))
        .join(table, "token")
        .groupBy("_row")
        .agg(
            F.count_if(F.col("count") > 0).alias("_known"),
            F.sum("log10p").alias("_log10p"),
        )
    )
    total = F.col(name)
    for field in ("known", "log10p"):
        total = total.withField(
            field, F.col(name)[field] + F.coalesce(f"_{field}", F.lit(0))
        )
    return (
        scores.join(rare_scores, "_row", "left")
        .withColumn(name, total)
        .drop("_known", "_log10p")
    )


class _CommonTokens:
    """An in-memory lookup of a model's tokens that occur at least `min_frequency` times."""

    def __init__(self, model: TokenModel, min_frequency: int):
        common_tokens = model.table.where(F.col("uses") >= min_frequency)
        table = common_tokens.select(
            "token", (F.col("count") == 0).alias("unknown"), "log10p"
        ).toArrow()
        self._tokenize = model.tokenize
        self._tokens = pd.Index(table["token"].to_numpy())
        # Missing tokens get index -1, which selects the defaults appended here.
        self._unknown = np.append(table["unknown"].to_numpy(), True)
        self._log10p = np.append(table["log10p"].to_numpy(), 0.0)

    def score(self, texts: pa.Array) -> pa.Array:
        tokens, bounds = self._tokenize(texts)
        indices = self._tokens.get_indexer(tokens)
        rare_positions = np.flatnonzero(indices < 0)
        columns = {
            "tokens": np.diff(bounds),
            "known": np.diff(bounds)
            - arrays.row_counts(self._unknown[indices], bounds),
            "log10p": arrays.row_sums(self._log10p[indices], bounds),
            "rare": arrays.list_array(
                tokens[rare_positions], np.searchsorted(rare_positions, bounds)
            ),
        }
        return pa.record_batch(columns).to_struct_array()
