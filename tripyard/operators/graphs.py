"""PageRank and shortest paths on a graph given as `nodes` and aggregated `edges`.

`nodes` has a `node` column. `edges` has one row per `source` and `target`, both present in `nodes`.
A graph of a few hundred nodes, such as a city's zones, is solved as a small adjacency matrix,
regardless of how many rows were aggregated into its edges. Larger graphs use iterative joins.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.storage.scratch import materialize

# A dense adjacency matrix for this many nodes takes 8 MB.
MAX_MATRIX_NODES = 1024

_RANK_TOLERANCE = 1e-10
_SOURCES_PER_TASK = 100


class Adjacency(NamedTuple):
    """The sorted node IDs and adjacency matrix of a small graph, where 0 means no edge."""

    nodes: np.ndarray
    matrix: np.ndarray


def build_adjacency_matrix(
    nodes: DataFrame, edges: DataFrame, value_col: str
) -> Adjacency:
    """Collect the graph to the driver as a dense adjacency matrix."""
    ids = np.array(
        sorted(row.node for row in nodes.select("node").collect()), dtype=np.int64
    )
    edge_table = edges.select("source", "target", value_col).toArrow()
    source, target, values = (column.to_numpy() for column in edge_table.columns)
    matrix = np.zeros((len(ids), len(ids)), dtype=values.dtype)
    matrix[np.searchsorted(ids, source), np.searchsorted(ids, target)] = values
    return Adjacency(ids, matrix)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    max_matrix_nodes: int = MAX_MATRIX_NODES,
) -> DataFrame:
    """Return each `node` with its PageRank `score`, normalised to sum to 1.

    Edges must have a positive `weight`. Dangling nodes distribute their score uniformly, as random
    jumps do. Both only scale the result, so solving x = 1 + damping * P'x and normalising suffices.
    """
    if nodes.count() > max_matrix_nodes:
        return _page_rank_by_joins(nodes.select("node"), edges, damping)
    graph = build_adjacency_matrix(nodes, edges, "weight")
    outgoing = graph.matrix.sum(axis=1, keepdims=True)
    transition_matrix = graph.matrix / np.where(outgoing > 0, outgoing, 1)
    num_nodes = len(graph.nodes)
    ranks = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T, np.ones(num_nodes)
    )
    return nodes.sparkSession.createDataFrame(
        pa.table({"node": graph.nodes, "score": ranks / ranks.sum()})
    )


def _page_rank_by_joins(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    edges = materialize(edges, "edges")
    outgoing = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    links = materialize(
        edges.join(outgoing, "source").select("source", "target", share), "links"
    )
    base_ranks = nodes.withColumn("mass", F.lit(1.0))
    ranks, total = base_ranks, 0.0
    # Ranks never decrease, so the change in their total is the L1 distance between iterations.
    for _ in range(math.ceil(math.log(_RANK_TOLERANCE, damping))):
        contributions = links.join(ranks, F.col("source") == F.col("node")).select(
            "target", F.col("mass") * F.col("share")
        )
        new_ranks = (
            base_ranks.union(contributions)
            .groupBy("node")
            .agg(F.sum("mass").alias("mass"))
        )
        ranks = materialize(new_ranks, "ranks", superseding=ranks)
        previous_total = total
        total = ranks.agg(F.sum("mass")).first()[0]
        if total - previous_total <= _RANK_TOLERANCE * total:
            break
    return ranks.select("node", (F.col("mass") / total).alias("score"))


def shortest_paths(
    nodes: DataFrame, edges: DataFrame, max_matrix_nodes: int = MAX_MATRIX_NODES
) -> DataFrame:
    """Return the minimum total `cost` per `source` and `target`, breaking ties by fewest `legs`.

    Edges must have a positive integer `cost`. Unreachable pairs are omitted.
    """
    if nodes.count() > max_matrix_nodes:
        return _shortest_paths_by_joins(edges)
    return _shortest_paths_in_tasks(nodes, build_adjacency_matrix(nodes, edges, "cost"))


def _shortest_paths_in_tasks(nodes: DataFrame, graph: Adjacency) -> DataFrame:
    """Send the adjacency matrix to each task and run Bellman-Ford from its partition of sources."""
    ids, num_nodes = graph.nodes, len(graph.nodes)
    unreachable = np.iinfo(np.int64).max // 2
    # Encode length as cost * num_nodes + legs to order paths by cost and then by legs.
    lengths = np.where(graph.matrix > 0, graph.matrix * num_nodes + 1, unreachable)

    def find_paths_from(source: int) -> pa.RecordBatch:
        distances = np.where(ids == source, 0, unreachable)
        improved = ids == source
        while improved.any():
            candidates = (distances[improved, None] + lengths[improved]).min(axis=0)
            improved = candidates < distances
            distances = np.minimum(distances, candidates)
        reachable = (distances > 0) & (distances < unreachable)
        cost, legs = np.divmod(distances[reachable], num_nodes)
        columns = [
            np.full(len(cost), source),
            ids[reachable],
            cost,
            legs.astype(np.int32),
        ]
        return pa.record_batch(columns, ["source", "target", "cost", "legs"])

    def find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(find_paths_from, batch["node"].to_pylist())

    sources = nodes.select("node").repartition(
        num_nodes // _SOURCES_PER_TASK + 1, "node"
    )
    return sources.mapInArrow(
        find_paths, "source bigint, target bigint, cost bigint, legs int"
    )


def _shortest_paths_by_joins(edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford from all sources, extending only paths improved in the last iteration."""
    edges = edges.filter(F.col("source") != F.col("target")).select(
        "source", "target", "cost"
    )
    edges = materialize(edges, "edges")
    next_edges = edges.toDF("target", "next", "step_cost")
    paths = edges.withColumns({"legs": F.lit(1), "improved": F.lit(True)})
    while not paths.filter("improved").isEmpty():
        extended_paths = (
            paths.filter("improved")
            .join(next_edges, "target")
            .select(
                "source",
                "next",
                F.col("cost") + F.col("step_cost"),
                F.col("legs") + 1,
                "improved",
            )
        )
        best = (
            paths.withColumn("improved", F.lit(False))
            .union(extended_paths)
            .filter(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg(F.min(F.struct("cost", "legs", "improved")).alias("best"))
        )
        paths = materialize(
            best.select("source", "target", "best.*"), "paths", superseding=paths
        )
    return paths.drop("improved")
