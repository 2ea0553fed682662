"""Count each text's private shingles: those that appear in no other text.

Shingles are pre-aggregated within each chunk of texts, so a frequent shingle is shuffled only once
per chunk. Both shuffles move packed arrays of keys and values, with one row per target partition
instead of one row per key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm import arrays
from tripyard.llm.corpus import portions, prepare_workers
from tripyard.llm.order_minhash import OrderMinHash, label_occurrences

_SHINGLES_PER_PARTITION = 1 << 17
_SHARED_OWNER = -1
_PACKED_SCHEMA = "part bigint, keys array<bigint>, values array<bigint>"


def private_shingle_counts(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the `private` shingle count of each node (`owner`) that has any.

    `texts` must have the columns `node`, `text` and `shingles` (the shingle count).
    """
    prepare_workers(texts.sparkSession)
    num_partitions = (
        texts.agg(F.sum("shingles")).first()[0] or 0
    ) // _SHINGLES_PER_PARTITION + 1

    def find_local_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for chunk in portions(batch["text"]):
                labelled = [*map(label_occurrences, method.shingles(chunk))]
                owners = np.repeat(nodes[: len(chunk)], [*map(len, labelled)])
                nodes = nodes[len(chunk) :]
                yield _pack_by_partition(
                    *_find_unique_owners(np.concatenate(labelled), owners),
                    num_partitions
                )

    def count_by_owner(packed: pa.Table) -> pa.Table:
        _, owners = _find_unique_owners(*_unpack_key_values(packed))
        return pa.table(
            _pack_by_partition(
                *np.unique(owners[owners != _SHARED_OWNER], return_counts=True),
                num_partitions
            )
        )

    def sum_counts(packed: pa.Table) -> pa.Table:
        groups = pa.table(_unpack_key_values(packed), ["owner", "count"]).group_by(
            "owner", use_threads=False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "private"}
        )

    local_owners = texts.select("node", "text").mapInArrow(
        find_local_owners, _PACKED_SCHEMA
    )
    partial_counts = local_owners.groupBy("part").applyInArrow(
        count_by_owner, _PACKED_SCHEMA
    )
    return partial_counts.groupBy("part").applyInArrow(
        sum_counts, "owner bigint, private bigint"
    )


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _SHARED_OWNER)


def _pack_by_partition(
    keys: np.ndarray, values: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    partition_ids = arrays.mix64(keys.view(np.uint64)) % np.uint64(num_partitions)
    order = np.argsort(partition_ids)
    distinct_ids, sizes = np.unique(partition_ids, return_counts=True)
    offsets = arrays.lengths_to_offsets(sizes)
    lists = (
        arrays.list_array(column[order].view(np.int64), offsets)
        for column in (keys, values)
    )
    return pa.record_batch(
        [distinct_ids.view(np.int64), *lists], ["part", "keys", "values"]
    )


def _unpack_key_values(packed: pa.Table) -> list[np.ndarray]:
    return [
        packed[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "values")
    ]
