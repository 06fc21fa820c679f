"""Connected components of a graph with bigint node IDs.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, and the number of iterations is roughly logarithmic in the graph diameter.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, greatest, least

from fareloom.operators.hot_keys import with_group_minimum
from fareloom.workspace import checkpoint

# Caps each chunk at two million edges with Spark's default Arrow batch size, regardless of partition size.
_MAX_BATCHES_PER_CHUNK = 200


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node ID in its component.

    Root nodes and isolated nodes are omitted from the result.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = checkpoint(
            _contract_partition_edges(edges.filter("node != root").distinct())
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood, including itself."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    edges_with_min = with_group_minimum(
        symmetric_edges, ["centre"], "neighbour", "least"
    )
    return edges_with_min.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(least, centre) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    edges_with_min = with_group_minimum(edges, ["node"], "root", "least")
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("node", "true AS points").union(
        edges.selectExpr("root", "false")
    )
    node_status = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _contract_partition_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars with the same connectivity, to reduce the number of iterations."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BATCHES_PER_CHUNK)):
            yield build_star_forest(
                np.hstack(
                    [
                        np.stack([column.to_numpy() for column in batch.columns])
                        for batch in chunk
                    ]
                )
            )

    def build_star_forest(edge_array: np.ndarray) -> pa.RecordBatch:
        nodes, endpoint_indices = np.unique(edge_array, return_inverse=True)
        src, dst = endpoint_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        non_root_mask = nodes != nodes[parent]
        return pa.record_batch(
            [nodes[non_root_mask], nodes[parent][non_root_mask]], names=["node", "root"]
        )

    return edges.mapInArrow(contract_batches, "node bigint, root bigint")
