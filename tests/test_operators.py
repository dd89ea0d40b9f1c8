"""Tests for the skew-handling, nearest-neighbour and connected-components operators against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest

from staymix.operators.components import connected_components
from staymix.operators.nearest import NearestNeighbourSearch
from staymix.operators.running import (
    BLOCK,
    after,
    before,
    split_hot_groups,
    overall,
    with_running_aggregates,
)
from staymix.operators.skew import find_hot_keys, lookup_join
from staymix.operators.tiles import find_neighbour_candidates
from staymix.session import configured
from tests.builders import collect_sorted_rows

_NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_hot_key_requires_both_high_row_count_and_large_share(spark):
    assert find_hot_keys(spark.range(1000).selectExpr("0L AS key"), ["key"]) is None
    assert (
        find_hot_keys(spark.range(1_000_000).selectExpr("id % 10 AS key"), ["key"])
        is None
    )
    skewed_df = spark.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id) AS key")
    assert collect_sorted_rows(
        skewed_df.filter(find_hot_keys(skewed_df, ["key"]).condition).distinct()
    ) == [(None,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, small_hot_keys, how):
    facts_df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id DIV 10 AS fact"
    )
    lookup_df = spark.range(100).selectExpr("id DIV 2 AS key", "id AS found")
    with configured(spark, _NO_BROADCAST_NO_AQE_CONF):
        assert collect_sorted_rows(
            lookup_join(facts_df, lookup_df, ["key"], how)
        ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_broadcast_lookup_skips_hot_key_detection(spark, small_hot_keys):
    fail_on_read_df = spark.range(10).selectExpr(
        "bigint(raise_error('the facts were read')) AS key"
    )
    assert lookup_join(
        fail_on_read_df, spark.range(10).toDF("key"), ["key"]
    ).columns == ["key"]


@pytest.mark.parametrize("input_partitions", [1, 64])
def test_salting_distributes_duplicate_rows_across_partitions(
    spark, small_hot_keys, input_partitions
):
    duplicates_df = spark.range(6400, numPartitions=input_partitions).selectExpr(
        "0L AS key"
    )
    with configured(spark, _NO_BROADCAST_NO_AQE_CONF):
        joined_df = lookup_join(duplicates_df, spark.range(10).toDF("key"), ["key"])
        partition_counts_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert (
            max(count for _, count in collect_sorted_rows(partition_counts_df)) <= 3200
        )


def test_blockwise_running_aggregates_match_unsplit_groups(spark, small_hot_keys):
    df = spark.range(600).selectExpr(
        "IF(id % 2 = 0, 0, id % 50) AS key", "id", "IF(id % 7 < 3, NULL, hash(id)) AS x"
    )
    aggregates = {
        f"{frame.__name__}_{agg_name}": frame(agg_name, "x")
        for frame in (before, after, overall)
        for agg_name in ("sum", "min", "max")
    }
    blocks_df = split_hot_groups(df, ["key"], ["id"], find_hot_keys(df, ["key"]))
    assert (
        max(
            size
            for *_, size in collect_sorted_rows(blocks_df.groupBy("key", BLOCK).count())
        )
        < 100
    )
    blockwise_df = with_running_aggregates(
        blocks_df, ["key"], ["id"], **aggregates
    ).drop(BLOCK)
    assert collect_sorted_rows(blockwise_df) == collect_sorted_rows(
        with_running_aggregates(df, ["key"], ["id"], **aggregates)
    )


def test_nearest_search_finds_all_true_neighbours_with_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate(
        [rng.normal(0, scale, (400, 2)) for scale in (1e-5, 0.02, 3)]
    )
    near_cluster_queries = rng.normal(0.4, 0.001, (100, 2))
    queries = np.concatenate(
        [rng.normal(0, scale, (100, 2)) for scale in (1e-5, 0.02, 6)]
        + [near_cluster_queries]
    )
    candidates_df = NearestNeighbourSearch(
        ["query"], dimensions=2, reach=1, cell_capacity=8
    ).candidates(
        spark.createDataFrame(
            pa.table({"query": range(len(queries)), "origin": queries.tolist()})
        ),
        spark.createDataFrame(
            pa.table({"point": range(len(points)), "position": points.tolist()})
        ),
    )
    actual = collect_sorted_rows(candidates_df, "query", "point")
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    expected = {
        (query, row.argmin()) for query, row in enumerate(distances) if row.min() <= 1
    }
    assert expected <= set(actual)
    assert len(actual) == len(set(actual)) < 25 * len(queries)


def test_tiled_search_finds_all_true_neighbours_with_few_candidates(spark):
    rng = np.random.default_rng(4)
    positions = np.concatenate([rng.normal(0, 1, (2000, 3)), [[50, 50, 50]]])
    query_mask = np.arange(len(positions)) % 2 == 0
    points = pa.table(
        {
            "id": range(len(positions)),
            "position": positions.tolist(),
            "searching": query_mask,
        }
    )
    candidates_df = find_neighbour_candidates(
        spark.createDataFrame(points), k=4, block_side=0.1, tile_size=40
    )
    actual = collect_sorted_rows(candidates_df, "id", "neighbour")
    nearest_indices = np.linalg.norm(positions[:, None] - positions, axis=2).argsort()
    assert {
        (point, neighbour)
        for point in np.flatnonzero(query_mask)
        for neighbour in nearest_indices[point, 1:5]
    } <= set(actual)
    assert len(actual) == len(set(actual)) < 25 * query_mask.sum()


def test_connected_components_handles_long_chains_star_and_self_loop(spark):
    nodes = random.Random(0).sample(range(-10_000, 10_000), 400)
    chain = nodes[:250]
    other_chain = nodes[250:300]
    star = nodes[300:399]
    edges = [
        *zip(chain, chain[1:]),
        *zip(other_chain[1:], other_chain),
        *((star[0], node) for node in star),
    ]
    edges += [edges[0], (nodes[-1], nodes[-1])]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, other_chain, star))
    )
