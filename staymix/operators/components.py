"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration hashes the nodes with a new seed and merges every node into the lowest-ranked node among itself and its
neighbours. This removes a constant fraction of the nodes in expectation, so even a long chain converges in a
logarithmic number of iterations, and no component has to fit in a single task.
"""

from pyspark.sql import DataFrame

from staymix.functions import exprs
from staymix.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the edges ``(a, b)`` with a representative node of its ``component``."""
    merge_maps = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        merge_maps.append(_find_merges(edges, seed=len(merge_maps)))
        for endpoint in ("a", "b"):
            targets = merge_maps[-1].selectExpr(f"node AS {endpoint}", "component")
            edges = (
                edges.join(targets, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = _deduplicate_edges(edges)
    labels = (
        merge_maps.pop()
        if merge_maps
        else edges.selectExpr("a AS node", "b AS component")
    )
    for merge_map in reversed(merge_maps):
        resolved = labels.selectExpr("node AS component", "component AS final")
        labels = merge_map.join(resolved, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, and materialize the result."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _find_merges(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS node)"
        for endpoint in ("a", "b")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(ranked_endpoints)}) AS offer"
    )
    return candidates.groupBy("node").agg(*exprs("min(offer).node AS component"))
