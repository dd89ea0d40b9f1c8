"""Tests for jump consistent hashing and slot numbering within shards."""

from collections import Counter

import numpy as np
import pytest

from staymix.llm.sharding import assign_shards, document_shards, jump_hash, write_shards
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, in_order, make_edge_case_documents, write_corpus


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_jump_hash_matches_reference_test_vectors():
    cases = [(1, 1, 0), (42, 57, 43), (0xDEAD10CC, 666, 361), (256, 1024, 520)]
    assert all(
        jump_hash(np.array([key], np.uint64), num_shards) == [expected_shard]
        for key, num_shards, expected_shard in cases
    )


@pytest.mark.parametrize("shards", [1, 8, 100])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(shards):
    keys = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    before = jump_hash(keys, shards)
    after = jump_hash(keys, shards + 1)
    assert set(after[after != before]) == {shards}
    np.testing.assert_allclose(np.bincount(after), len(keys) / (shards + 1), rtol=0.1)


def test_edge_case_rows_are_sharded_by_doc_id_with_contiguous_slots(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, "é") for doc_id in range(100, 3000)),
    ]
    sharded_rows = collect_sorted_rows(
        document_shards(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row[:2] for row in sharded_rows] == in_order(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert_contiguous_slots([row[4:6] for row in sharded_rows])
    assert len({(row[0], row[4]) for row in sharded_rows}) == len(dict(rows))
    assert {row[4] for row in sharded_rows} == set(range(8)) and all(
        row[6] in (row[4], 8) for row in sharded_rows
    )
    assert (
        collect_sorted_rows(document_shards(spark, write_corpus(tmp_path / "empty")))
        == []
    )


def test_written_shards_preserve_columns_and_order_is_independent_of_partitioning(
    spark, tmp_path
):
    documents_df = make_df(
        spark,
        "documents",
        [(index if index % 3 else 0, str(index)) for index in range(600)],
    )
    written_df = write_shards(
        assign_shards(documents_df, 3, tiebreak=["text"]), str(tmp_path)
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        assign_shards(documents_df.repartition(5), 3, tiebreak=["text"])
    )
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        documents_df.drop("shard", "slot")
    )
    assert_contiguous_slots(collect_sorted_rows(written_df, "shard", "slot"))
