"""Connected components of a graph with bigint nodes."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import prepare_lookup_table
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics

# Bounds per-task memory usage.
_MAX_EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, min_edges_per_task: int = 100_000
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``, the ID of a representative node.

    Edges are range-partitioned by node, and each task computes its local components. Nodes that appear in
    several partitions link those components into a smaller graph, which is solved recursively. Representatives
    are chosen pseudo-randomly, so even a long chain shrinks by a constant factor per level. The edges of a
    high-degree node are spread across several partitions.
    """
    return _compute_components(edges, min_edges_per_task, level=0)


def _compute_components(
    edges: DataFrame, min_edges_per_task: int, level: int
) -> DataFrame:
    edges, edge_count = checkpoint_with_metrics(edges.select("a", "b"), F.count("*"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(edge_count // min_edges_per_task, parallelism),
        math.ceil(edge_count / _MAX_EDGES_PER_TASK),
        1,
    )
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    partitioned_edges = (
        edges.repartition(1)
        if num_partitions == 1
        else symmetric_edges.repartitionByRange(num_partitions, "a", "b")
    )
    local_components = partitioned_edges.mapInArrow(
        partial(_label_partition, salt=level), "node bigint, component bigint"
    )
    if num_partitions == 1:
        return local_components
    components_by_node = checkpoint_rows(
        local_components.groupBy("node").agg(
            F.sort_array(F.collect_set("component")).alias("parts")
        )
    )
    contracted_edges = (
        components_by_node.selectExpr("parts[0] AS a", "explode(parts) AS b")
        .where("a != b")
        .distinct()
    )
    component_lookup = prepare_lookup_table(
        _compute_components(contracted_edges, min_edges_per_task, level + 1)
    ).withColumnRenamed("node", "part")
    return (
        components_by_node.selectExpr("node", "parts[0] AS part")
        .join(component_lookup, "part", "left")
        .selectExpr("node", "coalesce(component, part) AS component")
    )


def _label_partition(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays).ravel()
    # The hash is collision-free for 64-bit integers, so this indexes the nodes in a pseudo-random order.
    _, first_indices, node_indices = np.unique(
        pd.util.hash_array(endpoints ^ salt), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = _find_component_roots(node_indices[0::2], node_indices[1::2], len(nodes))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest connected node for each of nodes 0 to ``num_nodes - 1``, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
