"""Match passages against the suffix automata of their reference shards.

The hottest shards, up to a byte limit, are built once and broadcast. Their passages are matched
map-side, so even a passage shared by a third of all texts causes no task skew. All other shards are
shuffled with their passages and built in the receiving tasks, salted in proportion to the bytes
streamed through them. Both strategies produce the same results.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tripyard.llm.corpus import prepare_workers
from tripyard.llm.suffix_automaton import NO_MATCH, SuffixAutomaton
from tripyard.operators.frames import broadcast_if_small
from tripyard.storage.scratch import materialize, release

# For typical prose, the automata use about 60 times the text size in memory on each worker.
BROADCAST_BYTES = 1 << 20
_MAX_BROADCAST_SHARDS = 1 << 13
# Passages are streamed, not buffered, so more salt buckets would only add shard replicas.
_MAX_SALT_BUCKETS = 1 << 16

_MATCH_RESULT_SCHEMA = pa.schema(
    {
        "text_no": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "unmatched": pa.binary(),
    }
)


class Passage(NamedTuple):
    """Space-joined words of a text, either indexed in a shard or `streamed` through it."""

    shard: int
    streamed: bool
    text_no: int
    start: int
    words: str
    lane: int = 0


class MatchResult(NamedTuple):
    """A duplicate word span, or a window not found in its shard along with its fingerprint."""

    text_no: int
    start: int
    end: int
    unmatched: bytes | None = None


class ReferenceShard:
    """A suffix automaton over reference passages. Streaming is read-only, so tasks can share it."""

    def __init__(self, window: int):
        self._window = window
        self._automaton = SuffixAutomaton(window)
        self._window_ends: list[tuple[Passage, range]] = []
        self._own_repeats: set[int] = set()

    def add(self, passage: Passage) -> None:
        """Index a passage and record windows duplicated within it or in an earlier passage."""
        words = passage.words.split(" ")
        offset = self._automaton.size
        ends = range(offset + self._window - 1, offset + len(words))
        self._window_ends.append((passage, ends))
        for end, earlier_end in zip(
            ends, self._automaton.add(words)[self._window - 1 :], strict=True
        ):
            if earlier_end != NO_MATCH:
                self._own_repeats.update((end, earlier_end))

    def stream(self, passage: Passage, matched_ends: set[int]) -> Iterator[MatchResult]:
        """Yield a passage's results and add the ends of matched shard windows to `matched_ends`."""
        words = passage.words.split(" ")
        window = self._window
        matches = self._automaton.match(words)[window - 1 :]
        matched_ends.update(matches)
        yield from self._covered(passage, [end != NO_MATCH for end in matches])
        for offset in (offset for offset, end in enumerate(matches) if end == NO_MATCH):
            fingerprint = xxh3_128_digest(
                " ".join(words[offset : offset + window]).encode()
            )
            start = passage.start + offset
            yield MatchResult(passage.text_no, start, start + window, fingerprint)

    def own_findings(self, matched_ends: set[int]) -> Iterator[MatchResult]:
        """Yield the shard's own spans that are in `matched_ends` or duplicated within the shard."""
        duplicate_ends = matched_ends | self._own_repeats
        for passage, ends in self._window_ends:
            yield from self._covered(passage, [end in duplicate_ends for end in ends])

    def _covered(
        self, passage: Passage, duplicate_mask: list[bool]
    ) -> Iterator[MatchResult]:
        """Yield the word span covered by each run of consecutive duplicate windows."""
        start = passage.start
        for is_duplicate, windows in groupby(duplicate_mask):
            count = len([*windows])
            if is_duplicate:
                yield MatchResult(
                    passage.text_no, start, start + count + self._window - 1
                )
            start += count


def match_against_shards(
    passages: DataFrame,
    window: int,
    salt_bucket_bytes: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return materialized `MatchResult` rows for materialized `Passage` rows.

    Each passage must contain at least `window` words.
    """
    prepare_workers(passages.sparkSession)
    passage_bytes = F.octet_length("words")
    is_streamed = F.col("streamed")
    shard_stats = passages.groupBy("shard").agg(
        F.sum(F.when(~is_streamed, passage_bytes)).alias("bytes"),
        F.sum(F.when(is_streamed, passage_bytes)).alias("traffic"),
    )
    shard_stats = materialize(shard_stats, "loads")
    hot_shards = F.broadcast(_select_broadcast_shards(shard_stats, broadcast_bytes))
    bucket_counts = shard_stats.select(
        "shard", F.ceil(F.col("traffic") / salt_bucket_bytes).alias("lanes")
    )

    broadcast_results = _match_with_broadcast(
        passages.join(hot_shards, "shard", "left_semi"), window
    )
    salted_results = _match_with_salting(
        passages.join(hot_shards, "shard", "left_anti"), bucket_counts, window
    )
    match_results = materialize(broadcast_results.union(salted_results), "matches")
    release(shard_stats)
    return match_results


def _select_broadcast_shards(shard_stats: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Select the shards with the highest traffic-to-size ratio, up to `broadcast_bytes` total."""
    sort_keys = (F.col("traffic") / F.col("bytes")).desc(), "shard"
    candidates = shard_stats.where(
        F.isnotnull("traffic") & (F.col("bytes") <= broadcast_bytes)
    )
    return (
        candidates.orderBy(*sort_keys)
        .limit(_MAX_BROADCAST_SHARDS)
        .withColumn("total", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .where(F.col("total") <= broadcast_bytes)
        .select("shard")
    )


def _match_with_broadcast(passages: DataFrame, window: int) -> DataFrame:
    """Build and broadcast the shards to match without a shuffle. Their size must be bounded."""
    shards = defaultdict(lambda: ReferenceShard(window))
    for row in passages.where("NOT streamed").collect():
        shards[row.shard].add(Passage(**row.asDict()))
    broadcast_shards = passages.sparkSession.sparkContext.broadcast(dict(shards))

    def match_partition(streamed_passages: Iterator[Passage]) -> Iterator[MatchResult]:
        matched_ends = defaultdict(set)
        for passage in streamed_passages:
            yield from broadcast_shards.value[passage.shard].stream(
                passage, matched_ends[passage.shard]
            )
        for shard, ends in matched_ends.items():
            yield from broadcast_shards.value[shard].own_findings(ends)

    return _map_passages(passages.where("streamed"), match_partition)


def _match_with_salting(
    passages: DataFrame, bucket_counts: DataFrame, window: int
) -> DataFrame:
    """Replicate each shard to all its salt buckets and match each streamed passage in just one."""

    def match_partition(sorted_passages: Iterator[Passage]) -> Iterator[MatchResult]:
        for _, bucket in groupby(sorted_passages, attrgetter("shard", "lane")):
            shard = ReferenceShard(window)
            matched_ends = set()
            for passage in bucket:
                if passage.streamed:
                    yield from shard.stream(passage, matched_ends)
                else:
                    shard.add(passage)
            yield from shard.own_findings(matched_ends)

    num_buckets = F.least(F.coalesce("lanes", F.lit(1)), F.lit(_MAX_SALT_BUCKETS))
    passage_salt = F.array(F.pmod(F.xxhash64("text_no", "start"), num_buckets))
    salts = F.when(F.col("streamed"), passage_salt).otherwise(
        F.sequence(F.lit(0), num_buckets - 1)
    )
    salted_passages = (
        passages.join(
            broadcast_if_small(bucket_counts.where("lanes > 1")), "shard", "left"
        )
        .withColumn("lane", F.explode(salts))
        .drop("lanes")
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", "streamed")
    )
    return _map_passages(salted_passages, match_partition)


def _map_passages(
    passages: DataFrame,
    match_partition: Callable[[Iterator[Passage]], Iterator[MatchResult]],
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in pa.table(batch).to_batches(256)
        )
        rows = (Passage(**row) for chunk in chunks for row in chunk.to_pylist())
        for results in batched(match_partition(rows), 10_000):
            yield pa.record_batch(
                [*zip(*results, strict=True)], schema=_MATCH_RESULT_SCHEMA
            )

    return passages.mapInArrow(process_batches, from_arrow_schema(_MATCH_RESULT_SCHEMA))
