"""Tests comparing SimHash fingerprints, BK-trees and clustering with brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from staymix.llm.bk_tree import build_forest, hamming_distance, search
from staymix.llm.clusters import clusters
from staymix.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    in_order,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def make_clustered_fingerprints() -> np.ndarray:
    """Generate distinct fingerprints, each within Hamming distance 7 of one of a few cluster centres."""
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    flip_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randrange(8)))
        for _ in range(700)
    )
    return np.array(
        list({rng.choice(centres) ^ flip_mask for flip_mask in flip_masks}), np.uint64
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_forest_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints()
    forest = build_forest(fingerprints[:400] % 2, fingerprints[:400])
    actual_pairs = [
        pair
        for batch in search(forest, fingerprints % 3, fingerprints, radius)
        for pair in zip(*batch)
    ]
    within_radius = (
        hamming_distance(fingerprints[:, None], forest.fingerprints) <= radius
    )
    assert sorted(actual_pairs) == list(
        zip(
            *np.nonzero(within_radius & ((fingerprints % 3)[:, None] == forest.buckets))
        )
    )


@pytest.mark.parametrize(
    ("count", "tables"), [(10, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_block_masks_tolerate_four_bit_flips_at_every_corpus_size(count, tables):
    rng = random.Random(0)
    masks = block_masks(count, 4)
    flip_masks = [sum(2**bit for bit in rng.sample(range(64), 4)) for _ in range(2000)]
    assert len(masks) == tables and all(
        any(not mask & flip_mask for mask in masks) for flip_mask in flip_masks
    )


def test_splitting_oversized_shards_preserves_connected_components(spark):
    nodes = make_clustered_fingerprints().tolist()
    edges = collect_sorted_rows(
        link_fingerprints(
            spark.createDataFrame(pa.table({"fingerprint": nodes})), 4, part_nodes=24
        )
    )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(nodes)
    )


@pytest.mark.parametrize("last_edges", [0, 30])
def test_graph_contraction_finds_same_clusters_regardless_of_stopping_threshold(
    spark, last_edges
):
    edges = [
        *((n, n + 1) for n in range(20)),
        *((100, n) for n in range(101, 140)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    nodes = {node for edge in edges for node in edge}
    cluster_ids = dict(
        collect_sorted_rows(
            clusters(spark.createDataFrame(edges, "a BIGINT, b BIGINT"), last_edges)
        )
    )
    actual = {
        node: {
            other
            for other in nodes
            if cluster_ids.get(other, other) == cluster_ids.get(node, node)
        }
        for node in nodes
    }
    assert actual == find_connected_components(nodes, edges)


def test_components_match_brute_force_and_deduplication_keeps_one_row_per_component(
    spark, tmp_path
):
    rows = [
        *make_edge_case_documents(),
        *((100 + n, generate_text(n % 3, 400) + " end" * (n // 3)) for n in range(24)),
    ]
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for (doc_id, _), candidate in zip(rows, fingerprints)
                if candidate in components[fingerprint] and doc_id
            ),
            default=None,
        )

    expected = in_order(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )
    assert (
        collect_sorted_rows(
            simhash_components(spark, write_corpus(tmp_path, documents=rows))
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(
        documents_df := make_df(spark, "documents", rows)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == in_order(
        (get_min_doc_id(min(component)),) for component in set(components.values())
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(simhash_components(spark, write_corpus(tmp_path))) == []
