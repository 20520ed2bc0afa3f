"""Connected components of a graph of any size, by randomised contraction.

Each iteration labels every node with its lowest-hashing neighbour, itself included. Nodes with the same label are
merged and self-loops are dropped. The graph shrinks by a constant factor per iteration, even for a path (Bögeholz,
Brand and Todor, "In-database connected component analysis").
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillbook.llm.tasks import Batches, map_batches
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.workspace import pin

# Once at most this many edges remain, contraction stops and a single task computes the remaining components.
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges ``(a, b)``. Component ids are member nodes."""
    graph, label_mappings = pin(edges), []
    while not label_mappings or graph.rows > edges_per_task:
        labels = Lookup.measured(
            _min_hash_neighbours(graph.frame, seed=len(label_mappings)), ["node"]
        )
        label_mappings.append(labels.frame)
        contracted = _relabel_nodes(
            _relabel_nodes(graph.frame, "a", labels), "b", labels
        ).filter(col("a") != col("b"))
        graph = pin(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
    if graph.rows:
        label_mappings.append(
            map_batches(
                graph.frame.repartition(1),
                _compute_partition_components,
                "node long, component long",
            )
        )
    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        components = _relabel_nodes(
            mapping, "component", Lookup.measured(components, ["node"])
        )
    return components


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    min_hash_node = when(a_has_lower_hash, col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64("offer", lit(seed))).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    lookup = Lookup(labels.frame.toDF(column, "new_name"), [column], labels.small)
    return (
        lookup_join(df, lookup)
        .withColumn(column, coalesce("new_name", column))
        .select(*df.columns)
    )


def _compute_partition_components(batches: Batches) -> Iterator[tuple]:
    edges = pa.Table.from_batches(batches)
    yield local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
