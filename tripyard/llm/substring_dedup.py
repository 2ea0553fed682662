"""Removing every long run of words that occurs twice, with suffix automata of reference shards.

Streaming every document through every shard would be quadratic, so passages are routed first.

1. A window's anchor is the lowest-hashing short run of words inside it. Equal windows have equal
   anchors, and a window whose anchor occurs once cannot repeat.
2. A shard is a bounded stretch of one text. The lowest shard that has an anchor is its reference.
3. The references become suffix automata, and the most quoted of them are broadcast. The other
   passages with a shard's anchors stream through it, and matches of a window or more are removed on
   both sides.
4. Streamed windows that their reference lacks may still equal each other. Counting 128-bit
   fingerprints of just those windows makes the result complete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm import arrays
from tripyard.llm.arrays import Words
from tripyard.llm.corpus import (
    WORD,
    text_digest,
    join_texts_by_digest,
    text_or_empty,
    with_text_columns,
)
from tripyard.llm.reference_shards import BROADCAST_BYTES, match_against_shards
from tripyard.operators.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from tripyard.session import force_skew_join_optimization
from tripyard.storage.scratch import materialize, release

SHARD_WORDS = 1 << 14
# A task streams about as much through a copy of a shard as the largest shard holds.
_SALT_BUCKET_BYTES_PER_SHARD_WORD = 8


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    shard_words: int = SHARD_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` and `kept_text` to rows with a `text`.

    A word goes if it lies in `window` consecutive words that also start anywhere else in the input,
    even in the same text. No occurrence is spared, so there are no ties to break. The spans are
    maximal, in words from 0 with the end excluded, and `kept_text` joins the rest by single spaces.

    A null text counts as empty, and one shorter than a window stays whole. Repeated rows are
    occurrences like any other, and ids play no part. Other columns pass through, unless a new one
    has their name. `shard_words` bounds one automaton and `broadcast_bytes` the text of all that
    are broadcast. Neither changes the result.
    """
    force_skew_join_optimization(docs.sparkSession)
    texts = _build_anchored_texts(docs, window)
    passages = _extract_passages(docs, texts, window, shard_words)
    lane_bytes = _SALT_BUCKET_BYTES_PER_SHARD_WORD * shard_words
    findings = match_against_shards(passages, window, lane_bytes, broadcast_bytes)
    listed = _collect_spans_by_text(_find_maximal_spans(findings, texts))
    release(texts, passages, findings)
    return (
        docs.drop("removed_spans", "n_words", "n_removed", "kept_text")
        .withColumn("_digest", text_digest())
        .join(listed, "_digest", "left")
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .select("*", F.inline(F.transform(F.array(_extract_words()), _remove_spans)))
        .drop("_digest")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)


def _remove_spans(words: Column) -> Column:
    starts = F.array_prepend("removed_spans.end", 0)
    ends = F.array_append("removed_spans.start", F.size(words))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
    )
    removed = F.aggregate(
        "removed_spans", F.lit(0), lambda total, span: total + span.end - span.start
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        removed.cast("bigint").alias("n_removed"),
        F.array_join(F.flatten(gaps), " ").alias("kept_text"),
    )


def _build_anchored_texts(docs: DataFrame, window: int) -> DataFrame:
    """One numbered row per distinct text that has a window, with its runs of windows by anchor."""
    anchored = with_text_columns(
        docs.select("text", text_digest().alias("digest")),
        lambda texts: _compute_anchor_runs(texts, window),
        "n_words int, anchors array<bigint>, starts array<int>",
    )
    distinct = (
        anchored.filter(F.col("n_words") >= window)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_words", "anchors", "starts")),
        )
    )
    return materialize(
        distinct.withColumn("text_no", F.monotonically_increasing_id()), "anchors"
    )


def _compute_anchor_runs(texts: pa.Array, window: int) -> dict:
    """Winnowing: consecutive windows mostly have the same anchor, in the same place."""
    words = Words.of(texts)
    anchor_words = (window + 1) // 2
    hashes = arrays.window_hashes(words.hashes(), anchor_words).view(np.int64)
    lowest = hashes >> 32 << 32 | np.arange(len(hashes))
    seen, choices = 1, window - anchor_words + 1
    while seen < choices:
        step = min(seen, choices - seen)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        seen = seen + step

    window_counts = np.maximum(words.counts - window + 1, 0)
    places = lowest[arrays.concat_ranges(words.bounds[:-1], window_counts)] & 0xFFFFFFFF
    opening = np.flatnonzero(np.diff(places, prepend=-1))
    first_windows = arrays.lengths_to_offsets(window_counts)
    bounds = np.searchsorted(opening, first_windows)
    return {
        "n_words": words.counts,
        "anchors": arrays.list_array(hashes[places[opening]], bounds),
        "starts": arrays.list_array(
            opening - first_windows[arrays.offsets_to_row_indices(bounds)], bounds
        ),
    }


def _merged(spans: DataFrame, *by: str) -> DataFrame:
    """Join the spans of a text that touch or overlap and agree on the other columns."""
    order = Window.partitionBy("text_no", *by).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "gap", (F.col("start") > F.coalesce(reach, "start")).cast("int")
        )
        .withColumn("stretch", F.sum("gap").over(order))
        .groupBy("text_no", *by, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def _route_to_shards(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """The stretches of windows that may repeat, each with the shard that is their reference."""
    starts, number = F.col("starts"), F.col("number")
    runs = texts.select("*", F.posexplode("anchors").alias("number", "anchor")).select(
        "anchor",
        "text_no",
        starts[number].alias("start"),
        F.coalesce(F.get(starts, number + 1), F.col("n_words") - window + 1).alias(
            "end"
        ),
    )
    own_shard = F.xxhash64("text_no", F.floor(F.col("start") / shard_words))
    references = (
        runs.groupBy("anchor")
        .agg(F.min(own_shard).alias("shard"), F.count("*").alias("runs"))
        .filter("runs > 1")
        .drop("runs")
    )
    routed = runs.join(
        broadcast_if_small(materialize(references, "references")), "anchor"
    )
    routed = routed.withColumn("streamed", F.col("shard") != own_shard)
    return materialize(
        _with_digest(_merged(routed, "shard", "streamed"), texts), "routes"
    )


def _with_digest(spans: DataFrame, texts: DataFrame) -> DataFrame:
    return spans.join(broadcast_if_small(texts.select("text_no", "digest")), "text_no")


def _extract_passages(
    docs: DataFrame, texts: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """The words of each route. A text is shuffled once, by its digest, and split once."""
    routes = _route_to_shards(texts, window, shard_words)
    route = F.struct("shard", "streamed", "text_no", "start", "end")
    per_text = routes.groupBy("digest").agg(F.collect_list(route).alias("routes"))
    length = F.col("end") - F.col("start") + window - 1
    passages = (
        join_texts_by_digest(docs, per_text.select("digest"))
        .join(per_text, "digest")
        .withColumn("words", _extract_words())
        .select("words", F.inline("routes"))
        .withColumn(
            "words", F.array_join(F.slice("words", F.col("start") + 1, length), " ")
        )
        .drop("end")
    )
    return materialize(passages, "passages", superseding=routes)


def _find_maximal_spans(findings: DataFrame, texts: DataFrame) -> DataFrame:
    unmatched = findings.filter("unmatched IS NOT NULL")
    recurring = (
        unmatched.groupBy("unmatched").count().filter("count > 1").select("unmatched")
    )
    recurring = broadcast_if_small(materialize(recurring, "recurring"))
    spans = (
        findings.filter("unmatched IS NULL")
        .unionByName(unmatched.join(recurring, "unmatched", "left_semi"))
        .select("text_no", "start", "end")
        .union(texts.filter("copies > 1").select("text_no", F.lit(0), "n_words"))
    )
    return materialize(_with_digest(_merged(spans), texts).drop("text_no"), "spans")


def _collect_spans_by_text(spans: DataFrame) -> DataFrame:
    """A lookup of `removed_spans`. It is stored, as no hot key is split against an aggregate."""
    is_small = spans.count() <= MAX_BROADCAST_ROWS
    listed = spans.groupBy(F.col("digest").alias("_digest")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_spans")
    )
    stored = materialize(listed, "removals", superseding=spans)
    return F.broadcast(stored) if is_small else stored
