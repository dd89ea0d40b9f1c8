"""Connected components of an edge list.

Spark contracts the graph iteratively: each node merges into the node with the lowest hash among itself and its
neighbours. The hash is reseeded every round, and each round removes a constant fraction of the nodes. Once the edges
fit in a single task, a local union-find replaces the remaining rounds. The clusters are the same regardless of when
that switch happens.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from staymix.llm.batches import Batches
from staymix.sources.scratch import materialize

MAX_LOCAL_EDGES = 100_000


def clusters(edges_df: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES) -> DataFrame:
    """Compute the connected components of edges ``(a, b)`` as ``node, cluster`` rows.

    Each cluster is labelled by a representative node. Nodes missing from the result are their own representative.
    """
    merge_history = []
    edges_df = materialize(edges_df, "edges")
    while edges_df.count() > max_local_edges:
        merge_history.append(
            materialize(_find_merges(edges_df, seed=len(merge_history)), "merges")
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", merge_history[-1]), "b", merge_history[-1]
        ).filter("a != b")
        edges_df = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct(),
            "edges",
        )
    labels_df = (
        edges_df.coalesce(1)
        .mapInArrow(_solve_components_locally, "a BIGINT, b BIGINT")
        .selectExpr("b AS node", "a AS cluster")
    )
    for merges_df in reversed(merge_history):
        labels_df = _relabel_nodes(
            merges_df, "cluster", materialize(labels_df, "clusters")
        ).select("node", "cluster")
    return labels_df


def spanning_edges(
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    edge_indices: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Run union-find and return an edge from each non-root node ``b`` to the smallest node ``a`` in its component.

    ``edge_indices`` yields indices into the two node arrays. Memory scales with the number of nodes, regardless of
    how many edges it yields.
    """
    nodes, node_indices = np.unique(
        np.concatenate([left_nodes, right_nodes]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    for left_indices, right_indices in edge_indices:
        endpoints = np.stack(
            [node_indices[left_indices], node_indices[len(left_nodes) + right_indices]]
        )
        while (
            endpoints := roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
        ).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"a": nodes[roots[non_root_indices]], "b": nodes[non_root_indices]}
    )


def _find_merges(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint_expr = f"least(struct(xxhash64({seed}, a), a AS node), struct(xxhash64({seed}, b), b AS node)) AS offer"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", min_endpoint_expr
    )
    return candidates_df.groupBy("node").agg(expr("min(offer).node AS cluster"))


def _relabel_nodes(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their cluster labels.

    ``labels_df`` is already materialized, so Spark can split the skewed partition of a high-degree node.
    """
    joined_df = df.join(
        labels_df.selectExpr(f"node AS {node_col}", "cluster AS name"), node_col, "left"
    )
    return joined_df.withColumn(node_col, coalesce("name", node_col)).drop("name")


def _solve_components_locally(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        a, b = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield spanning_edges(a, b, [(np.arange(len(a)), np.arange(len(b)))])
