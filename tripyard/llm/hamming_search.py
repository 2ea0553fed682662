"""Exact nearest neighbor search over binary codes using incremental multi-index hashing.

Each code is split into m segments, with one hash table per segment. Step t probes table t % m at
radius t // m, after which the pigeonhole principle guarantees that every code within distance t has
been seen. A query stops once its kth verified distance is at most t (Norouzi, Punjani and Fleet,
2014).

Items are hash-partitioned by id into shards, and queries into blocks, both of bounded size, so a
frequent code causes no skew. Each task searches one shard for one query block, and Spark merges
the top-k results.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm import arrays
from tripyard.llm.corpus import prepare_workers
from tripyard.session import core_count
from tripyard.storage.scratch import materialize

# Number of probes or candidates a task holds in memory at once.
_WORKING_SET_SIZE = 1 << 20
# Each hit is packed into one integer that sorts by distance, then by row index.
_ROW_BITS = 32
_NO_HIT = np.iinfo(np.int64).max


def sign_code(vector_col: str) -> Column:
    """Quantize a vector to one bit per dimension, set if positive. Return null if null or empty."""
    signs = F.transform(
        vector_col, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
    )
    octets = F.regexp_extract_all(F.array_join(signs, ""), F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda bits: F.lpad(F.conv(F.rpad(bits, 8, "0"), 2, 16), 2, "0")
    )
    return F.when(F.size(vector_col) > 0, F.unhex(F.array_join(hex_bytes, "")))


def find_nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 1 << 20,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Return `query_id`, `rank`, `neighbor_id` and Hamming `distance` for each query's top k items.

    Both inputs need an integer `id` and a binary `code`; other columns are ignored. Ties are broken
    by lowest id, and a query that is also an item matches itself. Rows with a null id or code are
    dropped, and the rest are deduplicated by id, keeping the lowest code. Shorter codes are
    zero-padded. If there are fewer than k items, all are returned. An empty input produces an empty
    result.
    """
    spark = items.sparkSession
    prepare_workers(spark)
    queries, query_count, query_bytes = _materialize_codes(queries)
    items, item_count, item_bytes = _materialize_codes(items)
    num_shards = max(1, ceil(item_count / shard_rows))
    num_blocks = max(
        ceil(query_count / block_rows), ceil(core_count(spark) / num_shards)
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col, F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")
        )
        replicated = partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, max(query_bytes, item_bytes, 1))

    hits = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            partition_and_replicate(items, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search, "query_id bigint, neighbor_id bigint, distance bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "neighbor_id", "distance")
    return ranked.where(F.col("rank") <= k)


def _materialize_codes(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize one code per id and return the result, its row count and the max code length."""
    valid_df = df.select(F.col("id").cast("bigint"), "code").dropna()
    codes_df = materialize(
        valid_df.groupBy("id").agg(F.min("code").alias("code")), "codes"
    )
    row_count, max_length = codes_df.agg(F.count("*"), F.max(F.length("code"))).first()
    return codes_df, row_count, max_length or 0


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, code_bytes: int
) -> pa.Table:
    shard = shard.sort_by("id")
    # Ties are broken by lowest id, so only the first k items with the same code can be neighbors.
    duplicate_rank = (
        pd.Series(0, shard["code"].to_numpy()).groupby(level=0, sort=False).cumcount()
    )
    shard = shard.filter(pa.array(duplicate_rank.to_numpy() < k))
    hits = MultiIndex(_build_code_matrix(shard, code_bytes)).search(
        _build_code_matrix(block, code_bytes), k
    )
    is_hit = hits != _NO_HIT
    distances, row_indices = np.divmod(hits[is_hit], 1 << _ROW_BITS)
    return pa.table(
        {
            "query_id": block["id"].take(is_hit.nonzero()[0]),
            "neighbor_id": shard["id"].take(row_indices),
            "distance": distances,
        }
    )


def _build_code_matrix(table: pa.Table, code_bytes: int) -> np.ndarray:
    data, offsets = arrays.to_ragged_bytes(table["code"].combine_chunks())
    matrix = np.zeros((len(table), code_bytes), np.uint8)
    matrix[np.arange(code_bytes) < np.diff(offsets)[:, None]] = data
    return matrix


class MultiIndex:
    """Index with one hash table per code segment, each with about as many buckets as codes."""

    def __init__(self, codes: np.ndarray):
        num_bits = 8 * codes.shape[1]
        num_segments = ceil(num_bits / max(len(codes).bit_length(), 4))
        self._segments = np.array_split(np.arange(num_bits), num_segments)
        self._codes = self._as_words(codes)
        self._tables = []
        for segment in self._segments:
            keys = self._keys(codes, segment)
            bucket_sizes = np.bincount(keys, minlength=1 << len(segment))
            self._tables.append(
                (
                    np.argsort(keys),
                    arrays.lengths_to_offsets(bucket_sizes),
                    bucket_sizes,
                )
            )

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top k hits for each query, nearest first."""
        query_words = self._as_words(queries)
        keys = [self._keys(queries, segment) for segment in self._segments]
        top_k = np.full((len(queries), k), _NO_HIT)
        pending = np.arange(len(queries))
        for step in count():
            if not len(pending) or step > 8 * queries.shape[1]:
                return top_k
            radius, table_index = divmod(step, len(self._tables))
            for query_indices, row_indices in self._probe(
                table_index, radius, pending, keys[table_index]
            ):
                distances = np.bitwise_count(
                    query_words[query_indices] ^ self._codes[row_indices]
                ).sum(1, np.int64)
                self._keep_best(
                    top_k, query_indices, distances << _ROW_BITS | row_indices
                )
            pending = pending[top_k[pending, -1] >> _ROW_BITS > step]

    def _probe(
        self, table_index: int, radius: int, pending: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and row indices whose segments differ by exactly `radius` bits."""
        row_indices, bucket_offsets, bucket_sizes = self._tables[table_index]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(bucket_sizes))) == radius
        )
        for query_batch in arrays.bounded_slices(
            np.full(len(pending), len(flip_masks)), _WORKING_SET_SIZE
        ):
            buckets = (keys[pending[query_batch], None] ^ flip_masks).ravel()
            query_indices = np.repeat(pending[query_batch], len(flip_masks))
            counts = bucket_sizes[buckets]
            for probe_batch in arrays.bounded_slices(counts, _WORKING_SET_SIZE):
                positions = arrays.concat_ranges(
                    bucket_offsets[buckets[probe_batch]], counts[probe_batch]
                )
                yield np.repeat(
                    query_indices[probe_batch], counts[probe_batch]
                ), row_indices[positions]

    @staticmethod
    def _keep_best(
        top_k: np.ndarray, query_indices: np.ndarray, hits: np.ndarray
    ) -> None:
        is_better = hits < top_k[query_indices, -1]
        affected_queries = np.unique(query_indices[is_better])
        k = top_k.shape[1]
        query_indices = np.concatenate(
            [query_indices[is_better], np.repeat(affected_queries, k)]
        )
        hits = np.concatenate([hits[is_better], top_k[affected_queries].ravel()])
        order = np.lexsort((hits, query_indices))
        query_indices = query_indices[order]
        hits = hits[order]
        is_distinct = (np.diff(query_indices, prepend=-1) != 0) | (
            np.diff(hits, prepend=-1) != 0
        )
        query_indices = query_indices[is_distinct]
        hits = hits[is_distinct]
        rank = np.arange(len(query_indices)) - np.searchsorted(
            query_indices, query_indices
        )
        top_k[query_indices[rank < k], rank[rank < k]] = hits[rank < k]

    @staticmethod
    def _keys(codes: np.ndarray, segment: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(codes), np.int64)
        for bit in segment:
            keys = keys << 1 | codes[:, bit // 8] >> (bit % 8) & 1
        return keys

    @staticmethod
    def _as_words(codes: np.ndarray) -> np.ndarray:
        return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
