"""Near-duplicate clustering with Order MinHash, banded alignment and connected components.

1. Exact duplicates are collapsed into a single node.
2. Buckets with the same minimum node (the anchor) form a candidate group. Every candidate pair
   falls in a group, and a text is shuffled once per group instead of once per bucket or pair.
3. Groups are split into tiles of bounded size, each including the anchor. A task compares the texts
   of a tile and emits only edges that merge clusters, so a huge cluster takes linear work.
4. A split group may still contain several clusters. Texts with too many private shingles are
   pruned, and the remaining ones outside the largest cluster are compared with all other members,
   tile by tile. Every candidate pair is resolved.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.corpus import (
    portions,
    text_digest,
    join_texts_by_digest,
    with_text_columns,
)
from tripyard.llm.order_minhash import OrderMinHash
from tripyard.llm.private_shingles import private_shingle_counts
from tripyard.operators.components import connected_components
from tripyard.operators.frames import broadcast_if_small
from tripyard.session import force_skew_join_optimization
from tripyard.storage.scratch import materialize, release

TEXTS_PER_TILE = 128
# A text with more shingles than this occupies multiple slots in a tile.
_SHINGLES_PER_SLOT = 4096


def with_copy_classes(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Add `class_id` and `class_size`: each duplicate cluster's minimum `doc_id` and row count.

    A cluster is a connected component of exact and near duplicates. Null, empty and blank texts are
    all duplicates of each other, and texts are never truncated for comparison. Repeated rows also
    count as duplicates and are all returned. `class_id` is null only if every id in the cluster is
    null. Other columns are preserved, unless an added column has the same name. `tile_texts` limits
    the work per task without dropping any candidates.
    """
    cluster = F.col("_class")
    return (
        _join_clusters(docs, _find_duplicate_clusters(docs, method, tile_texts))
        .withColumn("class_id", F.coalesce(cluster["doc_id"], "doc_id"))
        .withColumn("class_size", F.coalesce(cluster["size"], F.lit(1)))
        .drop("_digest", "_class")
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Keep one unchanged row with the minimum `doc_id` per cluster (see `with_copy_classes`)."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    joined = _join_clusters(packed, _find_duplicate_clusters(docs, method, tile_texts))
    singletons = joined.filter("_class IS NULL").select("row")
    canonical = joined.filter("_digest = _class.digest AND doc_id <=> _class.doc_id")
    return singletons.union(canonical.dropDuplicates(["_digest"]).select("row")).select(
        "row.*"
    )


def _join_clusters(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    keyed = docs.drop("_class").withColumn("_digest", text_digest())
    return keyed.join(broadcast_if_small(clusters), "_digest", "left")


def _find_duplicate_clusters(
    docs: DataFrame, method: OrderMinHash, tile_texts: int
) -> DataFrame:
    """Map each text with an exact or near duplicate to its canonical document and cluster size."""
    force_skew_join_optimization(docs.sparkSession)
    nodes = _build_minhash_nodes(docs, method)
    members = _build_candidate_groups(nodes)
    texts = materialize(
        join_texts_by_digest(docs, _get_member_digests(nodes, members)), "candidates"
    )

    parts = members.groupBy("anchor").agg(
        F.ceil(_count_slots() / tile_texts).alias("parts")
    )
    split_groups = broadcast_if_small(materialize(parts.filter("parts > 1"), "cut"))
    edges = _find_verified_edges(
        _build_initial_tiles(members, split_groups), texts, method
    )
    components = connected_components(edges)
    if not split_groups.isEmpty():
        pending = _prune_candidates(
            members.join(split_groups, "anchor", "left_semi"), texts, method
        )
        tiles = _build_remaining_tiles(_with_component(pending, components), tile_texts)
        new_edges = _find_verified_edges(tiles, texts, method)
        if not new_edges.isEmpty():
            components = connected_components(edges.union(new_edges))
    clusters = _summarise_clusters(nodes, components)
    release(nodes, members, texts, edges, components)
    return clusters


def _build_minhash_nodes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return one row per distinct text, with its MinHash buckets and a unique node id."""
    rows = docs.select("doc_id", "text", text_digest().alias("digest"))
    sketched = with_text_columns(
        rows, method.sketch, "shingles bigint, buckets array<bigint>"
    )
    nodes = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
        F.first("buckets").alias("buckets"),
    )
    return materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Assign each node to the `anchor` (minimum node id) of every bucket it shares with another."""
    entries = nodes.select("node", "shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    members = entries.join(
        broadcast_if_small(materialize(shared_buckets, "buckets")), "bucket"
    )
    return materialize(
        members.select("anchor", "node", "shingles").distinct(), "neighbourhoods"
    )


def _get_member_digests(nodes: DataFrame, members: DataFrame) -> DataFrame:
    member_ids = broadcast_if_small(members.select("node"))
    return nodes.join(member_ids, "node", "left_semi").select(
        "digest", "node", "shingles"
    )


def _count_slots() -> Column:
    return F.sum(F.ceil(F.col("shingles") / _SHINGLES_PER_SLOT))


def _part(num_parts_column: str) -> Column:
    return F.pmod(F.xxhash64("anchor", "node"), F.col(num_parts_column))


def _build_initial_tiles(members: DataFrame, split_groups: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into tiles, replicating the anchor to every tile."""
    assigned = members.join(split_groups, "anchor", "left").filter("node != anchor")
    assigned = assigned.withColumn("tile", F.xxhash64("anchor", _part("parts")))
    tiles = assigned.select("tile", "node").union(
        assigned.select("tile", "anchor").distinct()
    )
    return tiles.withColumn("component", F.col("node"))


def _build_remaining_tiles(members: DataFrame, tile_texts: int) -> DataFrame:
    """Build tiles covering all pairs in each group, except pairs within its largest cluster."""
    cluster_sizes = members.groupBy("anchor", "component").agg(
        _count_slots().alias("places")
    )
    layouts = cluster_sizes.groupBy("anchor").agg(
        F.max_by("component", "places").alias("largest"),
        F.ceil(F.max("places") / tile_texts).alias("inner_parts"),
        F.ceil((F.sum("places") - F.max("places")) / tile_texts).alias("outer_parts"),
    )
    layouts = broadcast_if_small(
        materialize(layouts.filter("outer_parts > 0"), "shapes")
    )
    in_largest = F.col("component") == F.col("largest")
    outer_parts = F.col("outer_parts")
    part = F.when(in_largest, outer_parts + _part("inner_parts")).otherwise(
        _part("outer_parts")
    )
    parts_to_compare = F.when(in_largest, outer_parts).otherwise(
        outer_parts + F.col("inner_parts")
    )
    return (
        members.join(layouts, "anchor")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts_to_compare - 1)))
        .filter("part != other")
        .withColumn(
            "tile",
            F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other")),
        )
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Drop members with too many private shingles to be a near duplicate of any other member.

    A shingle unique to one member costs an edit against every other member. Pruning keeps the work
    linear when unrelated texts share a bucket because they have a passage in common.
    """
    member_texts = texts.join(
        broadcast_if_small(members.select("node")), "node", "left_semi"
    )
    counts = materialize(private_shingle_counts(member_texts, method), "private")
    exceeds_limit = F.col("private") > F.col("shingles") * method.edit_share
    return members.join(
        broadcast_if_small(counts),
        (F.col("node") == F.col("owner")) & exceeds_limit,
        "left_anti",
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges between components whose texts are verified as near duplicates in a tile."""

    def iter_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            shingles = (
                seq
                for chunk in portions(batch["text"])
                for seq in method.shingles(chunk)
            )
            yield from zip(
                batch["tile"].tolist(),
                batch["component"].tolist(),
                shingles,
                strict=True,
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(iter_shingles(batches), itemgetter(0)):
            _, components, shingles = zip(*tile_rows, strict=True)
            yield from method.link(shingles, np.array(components))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), 10_000):
            source, target = np.array(edges, np.int64).T
            yield pa.record_batch({"source": source, "target": target})

    joined = tiles.join(texts, "node").select("tile", "component", "text")
    ordered = joined.repartition("tile").sortWithinPartitions("tile", "component")
    return materialize(
        ordered.mapInArrow(verify_partition, "source bigint, target bigint"), "links"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumns(
        {
            "linked": F.col("component").isNotNull(),
            "component": F.coalesce("component", "node"),
        }
    )


def _summarise_clusters(nodes: DataFrame, components: DataFrame) -> DataFrame:
    duplicates = _with_component(nodes, components).filter("linked OR copies > 1")
    summaries = duplicates.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first"),
        F.sum("copies").alias("size"),
    )
    summaries = broadcast_if_small(materialize(summaries, "summaries"))
    clusters = duplicates.join(summaries, "component").select(
        F.col("digest").alias("_digest"),
        F.struct("first.doc_id", "first.digest", "size").alias("_class"),
    )
    return materialize(clusters, "classes")
