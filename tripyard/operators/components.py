"""Connected components by randomised contraction.

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
This shrinks even a long chain by a constant factor, so the number of iterations is logarithmic
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). An iteration is
one aggregation and two joins and never collects adjacency lists, so high-degree nodes need no
special handling.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.storage.scratch import materialize, release

# At or below this edge count, finishing in a single task is faster than another iteration.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for every node with an edge to another node.

    `edges` must have non-null `source` and `target` columns. Each component is identified by an
    arbitrary member node.
    """
    mappings = []
    remaining = materialize(_normalize_edges(edges), "edges")
    for iteration in count():
        if remaining.count() <= max_task_edges:
            break
        mappings.append(_lowest_neighbours(remaining, iteration))
        contracted = _relabel(
            _relabel(remaining, "source", mappings[-1]), "target", mappings[-1]
        )
        remaining = materialize(
            _normalize_edges(contracted), "edges", superseding=remaining
        )

    components = materialize(
        _label_in_single_partition(remaining), "components", superseding=remaining
    )
    for mapping in reversed(mappings):
        expanded = _relabel(mapping, "component", components)
        components = materialize(expanded, "components", superseding=components)
    release(*mappings)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges, excluding self-loops."""
    ordered = edges.filter(F.col("source") != F.col("target")).select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return ordered.distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    source, target = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(source, target).alias("offer"),
    )
    mapping = candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    return materialize(mapping, "merges")


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node IDs in `column` with their component IDs, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = list(batches)
        if not edge_batches:
            return
        endpoints = [
            batch[column] for column in ("source", "target") for batch in edge_batches
        ]
        encoded = pa.concat_arrays(endpoints).dictionary_encode()
        source, target = encoded.indices.to_numpy().reshape(2, -1)
        parent = np.arange(len(encoded.dictionary))
        while (parent[source] != parent[target]).any():
            roots = parent[source], parent[target]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = encoded.dictionary
        yield pa.record_batch({"node": nodes, "component": nodes.take(parent)})

    node_type = edges.schema["source"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_nodes, f"node {node_type}, component {node_type}"
    )
