"""Community detection by modularity maximisation (Newman, PNAS 2006).

A greedy search moves single nodes and merges communities until modularity stops improving. It runs
once from the known groups and once from singleton communities, and keeps the better result. Spark
aggregates any number of rows into weighted edges, and the search runs on the adjacency matrix. It
is intended for a bounded node set from a lookup table, such as a city's zones, not for one that
grows with the data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.graphs import build_adjacency_matrix
from tripyard.storage.scratch import materialize

# Smaller gains are floating-point noise, and accepting them could cause an infinite loop.
_MIN_GAIN = 1e-12


def modularity_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `strength` and `community` (the community's smallest node ID).

    `nodes` has `node` and a known `group`; `edges` has one `weight` per `source` and `target`.
    Edge direction and self-loops are ignored, and nodes with no other edges are omitted. The result
    is deterministic.
    """
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    symmetric = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    links = non_loop_edges.select(symmetric, "weight").groupBy("source", "target")
    links = materialize(links.agg(F.sum("weight").alias("weight")), "links")
    strengths = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    linked = materialize(
        nodes.select("node", "group").join(strengths, "node"), "linked"
    )

    graph = build_adjacency_matrix(linked, links, "weight")
    group_by_node = dict(linked.select("node", "group").collect())
    label_ids = _maximize_modularity(
        graph.matrix, [group_by_node[node] for node in graph.nodes]
    )
    labels = nodes.sparkSession.createDataFrame(
        pa.table({"node": graph.nodes, "label": label_ids})
    )
    names = labels.groupBy("label").agg(F.min("node").alias("community"))
    return (
        linked.join(labels, "node")
        .join(names, "label")
        .select("node", "strength", "community")
    )


def _maximize_modularity(weights: np.ndarray, groups: list) -> np.ndarray:
    normalized = weights / weights.sum()
    modularity = normalized - np.outer(normalized.sum(axis=1), normalized.sum(axis=1))

    def optimize(labels: np.ndarray) -> np.ndarray:
        while _move_nodes(modularity, labels) or _merge_best_pair(modularity, labels):
            pass
        return labels

    seeds = np.array([groups.index(group) for group in groups], int), np.arange(
        len(groups)
    )
    return max(
        map(optimize, seeds),
        key=lambda labels: modularity[labels[:, None] == labels].sum(),
    )


def _move_nodes(modularity: np.ndarray, labels: np.ndarray) -> bool:
    """Move each node in turn to the (possibly empty) community with the highest modularity gain."""
    moved = False
    for node, row in enumerate(modularity):
        gains = np.bincount(labels, row, minlength=len(labels))
        gains[labels[node]] -= row[node]
        if gains.max() > gains[labels[node]] + _MIN_GAIN:
            labels[node], moved = gains.argmax(), True
    return moved


def _merge_best_pair(modularity: np.ndarray, labels: np.ndarray) -> bool:
    unique_labels = np.unique(labels)
    membership = (labels[:, None] == unique_labels).astype(float)
    gains = np.triu(membership.T @ modularity @ membership, 1)
    if gains.max(initial=0) <= _MIN_GAIN:
        return False
    target_label, source_label = unique_labels[
        list(np.unravel_index(gains.argmax(), gains.shape))
    ]
    labels[labels == source_label] = target_label
    return True
