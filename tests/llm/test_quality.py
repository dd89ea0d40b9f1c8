"""Tests for the quality classifier's components and its accuracy on held-out texts."""

import zlib

import numpy as np
import pytest

from staymix.llm.labels import sample_labelled_documents
from staymix.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality,
    fit_isotonic_curve,
    quality_scores,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


def make_low_quality_text(doc_id: int) -> str:
    """Generate synthetic low-quality text that is all caps, repetitive or symbol-heavy."""
    words = generate_text(doc_id, 40 + doc_id % 90).split()
    return [
        "!! ".join(words).upper(),
        " ".join(sorted(words[:6] * 9)),
        "### ".join(words),
    ][doc_id % 3]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scale = np.array([1.0, 2, 3])
    design_matrix = FourierFeatures.draw(np.zeros(3), scale, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scale) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(design_matrix @ design_matrix.T - 1, kernel, atol=0.03)


def test_isotonic_calibration_pools_adjacent_violators():
    counts = np.array([2.0, 0, 2, 6, 1])
    positives = np.array([0.0, 0, 2, 2, 1])
    knots, probabilities = fit_isotonic_curve(counts, positives, counts * np.arange(5))
    assert (knots.tolist(), probabilities.tolist()) == ([0, 2.75, 4], [0, 0.5, 1])


def test_classifies_held_out_texts_without_label_leakage(spark, tmp_path):
    is_high_quality = {doc_id: doc_id % 5 != 0 for doc_id in range(100, 500)}
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in is_high_quality
    }
    texts = [
        (
            doc_id,
            (
                generate_text(doc_id, 10 + doc_id % 120)
                if is_high_quality[doc_id]
                else make_low_quality_text(doc_id)
            ),
        )
        for doc_id in is_high_quality
    ]

    def score_corpus(dir_name: str, flip_held_out: bool) -> list[tuple]:
        labels = [
            *(
                (
                    doc_id,
                    int(
                        is_high_quality[doc_id]
                        != (flip_held_out and is_held_out[doc_id])
                    ),
                )
                for doc_id in is_high_quality
            ),
            (None, 1),
            (6, None),
            (-5, 0),
        ]
        data_dir = write_corpus(
            tmp_path / dir_name,
            documents=[*texts, *make_edge_case_documents()],
            labels=labels,
        )
        return collect_sorted_rows(quality_scores(spark, data_dir))

    scored_rows = score_corpus("true", flip_held_out=False)
    assert scored_rows == score_corpus("flipped", flip_held_out=True)
    assert len(scored_rows) == len(texts) + len(make_edge_case_documents())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scored_rows
    )
    assert {
        doc_id: held_out
        for doc_id, held_out, _, _ in scored_rows
        if doc_id in is_high_quality
    } == is_held_out
    assert (
        np.mean(
            [
                predicted == is_high_quality[doc_id]
                for doc_id, held_out, _, predicted in scored_rows
                if held_out and doc_id in is_high_quality
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    ("labels", "all_stay"),
    [([], True), ([(6, 1), (8, 1)], True), ([(6, 0), (8, 0)], False)],
)
def test_keeps_or_drops_all_documents_with_fewer_than_two_classes(
    spark, labels, all_stay
):
    documents_df = make_df(spark, "documents", make_edge_case_documents())
    filtered_df = drop_low_quality(
        documents_df, fit_quality(documents_df, make_df(spark, "labels", labels))
    )
    assert (
        collect_sorted_rows(filtered_df) == collect_sorted_rows(documents_df) * all_stay
    )


def test_label_sample_is_capped_and_deduplicated_by_doc_id(spark):
    documents_df = make_df(
        spark, "documents", [(doc_id, str(doc_id)) for doc_id in range(500)]
    )
    labels_df = make_df(
        spark,
        "labels",
        [(doc_id, label) for doc_id in range(500) for label in (0, 1, 7)],
    )
    sample = collect_sorted_rows(
        sample_labelled_documents(documents_df, labels_df, "quality", max_labels=50)
    )
    assert len(set(sample)) == len(sample) == 50 and {label for _, label in sample} == {
        1
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(quality_scores(spark, write_corpus(tmp_path))) == []
