"""Tests that entropy balancing meets its targets with tilted sampling rates and stays close after rounding."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from staymix.llm.mixing import allocate_capped_shares, plan_mix, source_mix
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, make_edge_case_documents, write_corpus


def test_excess_is_redistributed_until_all_shares_are_within_caps():
    shares = allocate_capped_shares(
        120, np.array([1.0, 2, 3, 0]), np.array([500, 50, 20, 500])
    )
    assert shares.tolist() == [50, 50, 20, 0]
    assert allocate_capped_shares(
        120, np.array([1.0, 1]), np.array([5, 0])
    ).tolist() == [5, 0]


def test_rates_are_exponentially_tilted_and_copy_counts_meet_targets(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 90), None, "aaaaabbbcd"[doc_id % 10])
        for doc_id in range(3000)
    ]
    documents_df = make_df(spark, "documents", rows)
    weights = {"a": 1, "b": 3, "c": 1}
    mix = plan_mix(documents_df, weights)
    allocation = mix.allotment().toPandas()
    for source, weight in weights.items():
        source_rows = allocation[allocation["source"] == source]
        target = allocation["size"].sum() * weight / 5
        assert source_rows["target"].tolist() == pytest.approx(
            [target] * len(source_rows)
        )
        assert source_rows["rate"] @ source_rows["size"] == pytest.approx(
            target, rel=2e-4
        )
        assert abs(source_rows["copies"] @ source_rows["size"] - target) <= 45
        assert (source_rows["copies"] - source_rows["rate"]).abs().max() < 1
        tilts = (
            np.log(source_rows["rate"] / (3 - source_rows["rate"])) + math.log(2)
        ) / source_rows["size"]
        assert tilts.std() < 1e-9 < abs(tilts.mean())
    assert set(allocation[allocation["source"] == "d"]["copies"]) == {0}

    resampled_df = plan_mix(documents_df.repartition(7), weights).apply(documents_df)
    assert resampled_df.columns == documents_df.columns
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_rows(resampled_df, "doc_id")
    ) == Counter(dict(zip(allocation.doc_id, allocation.copies)))


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    source_sizes = {"B": 300, "a": 20, "～": 280, "\U0001f600": 0, None: 60}
    rows = [(None, "", None, "\U0001f600")]
    rows += [
        (doc_id, "w", None, source)
        for source, size in source_sizes.items()
        for doc_id in range(size)
    ]
    grouped_mix = source_mix(spark, write_corpus(tmp_path, documents=rows)).groupBy(
        "source", "source_size", "target"
    )
    assert collect_sorted_rows(grouped_mix.sum("taken")) == [
        (None, 60, 180, 180),
        ("B", 300, 105, 105),
        ("a", 20, 60, 60),
        ("～", 280, 315, 315),
        ("\U0001f600", 0, 0, 0),
    ]


def test_edge_case_rows_get_copy_counts_within_cap(spark, tmp_path):
    rows = [
        (*row, None, [None, "a", "b"][index % 3])
        for index, row in enumerate(make_edge_case_documents())
    ]
    mixed_rows = collect_sorted_rows(
        source_mix(spark, write_corpus(tmp_path, documents=rows)),
        "size",
        "taken",
        "copies",
    )
    assert [row[0] for row in mixed_rows] == sorted(
        len((row[1] or "").encode().split()) for row in rows
    )
    assert all(
        taken == copies * size and copies in (range(4) if size else [1])
        for size, taken, copies in mixed_rows
    )
    assert (
        collect_sorted_rows(source_mix(spark, write_corpus(tmp_path / "empty"))) == []
    )
