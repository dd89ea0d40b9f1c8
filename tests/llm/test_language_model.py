"""Tests for the attention model's numerics, and for scoring against a brute-force reference and on held-out texts."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from staymix.llm.attention import Architecture, ForwardPass, Windows, split_into_windows
from staymix.llm.language_model import language_model_scores, score_texts
from staymix.llm.subwords import BOUNDARY, ID_COUNT, read_ranks, build_symbol_mapping
from staymix.llm.tables import select_keyed_texts
from staymix.llm.unigram import count_words
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, in_order, make_edge_case_documents, write_corpus

TINY_ARCHITECTURE = Architecture(width=6, context=5, branching=3)


def random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(
        0, 0.7, len(TINY_ARCHITECTURE.initial(np.ones(TINY_ARCHITECTURE.symbols), 0))
    )


def random_batch(batch_size: int) -> tuple[np.ndarray, Windows]:
    """Return weights for the default architecture, and windows with over half of their targets in the first group."""
    architecture = Architecture()
    symbols = (
        np.random.default_rng(4).zipf(1.3, batch_size * architecture.context)
        % architecture.symbols
    )
    windows = split_into_windows(
        symbols.astype(np.uint16),
        np.array([len(symbols)]),
        architecture.context,
        overlap=0,
    )
    return architecture.initial(np.ones(architecture.symbols), 0), windows


def compute_expected_unigram_scores(rows: list[tuple], is_training) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_metrics(tokens: list) -> tuple:
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score,
        )

    return [
        pytest.approx(row)
        for row in in_order(
            (doc_id, *compute_metrics(tokens)) for doc_id, tokens in tokenized_docs
        )
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    flat_weights = random_weights()
    windows = split_into_windows(
        rng.integers(9, size=30, dtype=np.uint16),
        np.array([2, 17, 11]),
        TINY_ARCHITECTURE.context,
        overlap=2,
    )
    gradient = np.empty_like(flat_weights)
    ForwardPass(TINY_ARCHITECTURE.unpack(flat_weights), windows).backpropagate(
        TINY_ARCHITECTURE.unpack(gradient)
    )

    def loss(weights: np.ndarray) -> float:
        return (
            -ForwardPass(TINY_ARCHITECTURE.unpack(weights), windows)
            .log_likelihoods()
            .sum()
        )

    steps = 1e-6 * np.eye(len(flat_weights))
    numerical_gradient = [
        (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6 for step in steps
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_probabilities_sum_to_one_and_ignore_future_tokens(precision):
    symbols = np.random.default_rng(2).integers(9, size=(9, 6), dtype=np.uint16)
    symbols[:, :3], symbols[:, 3] = [4, 0, 7], np.arange(9)
    windows = Windows(symbols, np.tile(np.arange(5) == 2, (9, 1)), np.arange(9))
    log_probs = ForwardPass(
        TINY_ARCHITECTURE.unpack(random_weights().astype(precision)), windows
    ).log_likelihoods()
    assert np.exp(log_probs).sum() == pytest.approx(1)
    np.testing.assert_allclose(
        log_probs,
        ForwardPass(
            TINY_ARCHITECTURE.unpack(random_weights()), windows
        ).log_likelihoods(),
        atol=0.15,
    )


def test_scoring_matmuls_need_no_repacking(monkeypatch):
    (flat_weights, windows), original_matmul, calls = random_batch(1000), np.matmul, []

    def matmul_spy(left: np.ndarray, right: np.ndarray, **kwargs) -> np.ndarray:
        transposed = [
            operand.strides[-1] != operand.itemsize for operand in (left, right)
        ]
        calls.append((math.prod(left.shape[-2:]) * right.shape[-1], transposed))
        return original_matmul(left, right, **kwargs)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    ForwardPass(Architecture().unpack(flat_weights), windows).log_likelihoods()
    sizes, layouts = zip(*calls)
    assert max(sizes) <= 10**6
    assert [False, True] not in layouts


def test_scoring_peak_memory_is_under_450_bytes_per_token():
    flat_weights, windows = random_batch(1000)
    weights = Architecture().unpack(flat_weights)
    ForwardPass(weights, windows).log_likelihoods()
    tracemalloc.start()
    try:
        ForwardPass(weights, windows).log_likelihoods()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / windows.scored.sum() < 450


def test_multi_block_batch_matches_per_window_results():
    (flat_weights, windows), unpack = random_batch(301), Architecture().unpack

    def run_forward_backward(batch: Windows) -> tuple[np.ndarray, np.ndarray]:
        forward_pass = ForwardPass(unpack(flat_weights.astype(np.float64)), batch)
        gradient = np.empty(len(flat_weights))
        log_probs = forward_pass.log_likelihoods()
        forward_pass.backpropagate(unpack(gradient))
        return log_probs, gradient

    log_probs, gradient = run_forward_backward(windows)
    window_log_probs, window_gradients = zip(
        *(run_forward_backward(windows.take(slice(row, row + 1))) for row in range(301))
    )
    np.testing.assert_allclose(log_probs, np.concatenate(window_log_probs))
    np.testing.assert_allclose(gradient, sum(window_gradients), atol=1e-9)


@pytest.mark.parametrize("sign", [-1, 1])
def test_extreme_logits_are_clipped(sign):
    flat_weights, windows = random_batch(3)
    weights = Architecture().unpack(flat_weights)

    def compute_log_probs(bias: int) -> np.ndarray:
        weights.outputs[0, 0, :-1], weights.outputs[0, 0, -1] = 0, sign * bias
        return ForwardPass(weights, windows).log_likelihoods()

    assert np.isfinite(compute_log_probs(1000)).all()
    np.testing.assert_array_equal(compute_log_probs(1000), compute_log_probs(40))


@pytest.mark.parametrize("overlap", range(5))
def test_overlapping_windows_score_every_token_once(overlap):
    lengths = np.arange(2, 20)
    windows = split_into_windows(
        np.concatenate([np.arange(n) for n in lengths]), lengths, 5, overlap
    )
    for doc_index, length in enumerate(lengths):
        doc_windows = windows.take(windows.owners == doc_index)
        assert doc_windows.symbols[:, 1:][doc_windows.scored].tolist() == list(
            range(1, length)
        )
        assert not doc_windows.scored[1:, :overlap].any()


def test_slicing_shuffled_windows_matches_permutation_indexing():
    windows = split_into_windows(
        np.arange(90), np.array([2, 57, 31]), TINY_ARCHITECTURE.context, overlap=0
    )
    batch = windows.shuffled(np.random.default_rng(3)).take(slice(4, 12))
    np.testing.assert_equal(
        tuple(batch),
        tuple(windows.take(np.random.default_rng(3).permutation(19)[4:12])),
    )


def test_rare_subword_maps_to_lexicographically_preceding_common_subword():
    ranks = {b"ing": 0, b" the": 1, b" a": 2, b" then": 3, b"ings": 4, b" an": 5}
    counts = np.zeros(ID_COUNT)
    counts[[*range(6), BOUNDARY]] = [7, 9, 8, 1, 2, 3, 5]
    assert build_symbol_mapping(ranks, counts, 4)[[*range(6), BOUNDARY]].tolist() == [
        3,
        2,
        1,
        2,
        3,
        1,
        0,
    ]


@pytest.mark.parametrize("common_words", [0, 40])
def test_subword_ids_and_unigram_scores_are_exact_regardless_of_broadcast_size(
    spark, common_words
):
    texts_df = select_keyed_texts(
        make_df(spark, "documents", make_edge_case_documents())
    )
    ranks = read_ranks()
    word_counts = count_words(texts_df.filter("row_key.doc_id > 4"), common_words)
    encoded_df = word_counts.encode(texts_df.withColumn("original", col("text")), ranks)
    subword_by_id = {rank: subword for subword, rank in ranks.items()} | {
        BOUNDARY: b"|"
    }
    for original, ids in collect_sorted_rows(encoded_df, "original", "ids"):
        decoded = b"".join(map(subword_by_id.get, np.frombuffer(ids, "<u2").tolist()))
        assert decoded == b" ".join([b"|", *original.encode().lower().split()]) + b"|"
    scores_df = word_counts.with_base_score(encoded_df)
    actual = collect_sorted_rows(
        scores_df, "row_key.doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual == compute_expected_unigram_scores(
        make_edge_case_documents(), lambda doc_id: (doc_id or 0) > 4
    )


def test_edge_case_rows_get_expected_metrics_and_finite_scores(spark, tmp_path):
    def is_training(doc_id: int | None) -> bool:
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 != 0

    rows = [
        *make_edge_case_documents(),
        *((doc_id, f"Ba de {doc_id}") for doc_id in range(20, 50)),
    ]
    scores = collect_sorted_rows(
        language_model_scores(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [(row[0], *row[2:6]) for row in scores] == compute_expected_unigram_scores(
        rows, is_training
    )
    assert all(
        row[1] != is_training(row[0]) and -math.inf < row[6] < 0 for row in scores
    )
    empty_text_scores = [row[6:] for row in scores if row[2] == 1]
    assert empty_text_scores == [pytest.approx((empty_text_scores[0][0], 1))] * 4


def test_held_out_scores_reflect_dependencies_that_require_attention(spark):
    rng = random.Random(0)
    words = "cat dog sun red two man".split()

    def make_text(repeat_word: bool) -> str:
        pairs = (
            (word, word if repeat_word else rng.choice(words))
            for word in rng.choices(words, k=250)
        )
        return " ".join(f"{first} and {second} so" for first, second in pairs)

    rows = [(doc_id, make_text(repeat_word=doc_id < 1020)) for doc_id in range(1040)]
    documents_df = make_df(spark, "documents", rows).coalesce(2)
    scores = dict(
        collect_sorted_rows(
            score_texts(documents_df, col("doc_id") < 1000), "doc_id", "score"
        )
    )
    # A bigram model sees only the previous word, so at best it guesses both words of each pair.
    best_bigram_score = 2 * 250 * math.log10(1 / len(words))
    assert min(scores[doc_id] for doc_id in range(1000, 1020)) > 0.8 * best_bigram_score
    assert max(scores[doc_id] for doc_id in range(1020, 1040)) < best_bigram_score


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(language_model_scores(spark, write_corpus(tmp_path))) == []
    )
