"""Tests that winnowing finds exactly the same matching windows as a brute-force comparison."""

import hashlib
import random

import pytest

from staymix.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    generate_text,
    get_reference_rows,
    write_corpus,
)


def test_sample_data_matches_reference_sql(spark, sample_dir):
    actual = collect_sorted_rows(benchmark_overlap(spark, sample_dir))
    assert actual == get_reference_rows(benchmark_overlap, sample_dir)
    assert {row[-1] for row in actual} == {False, True}


def test_edge_cases_short_items_and_repetitive_texts_match_reference_sql(
    spark, tmp_path
):
    rng = random.Random(0)

    def generate_repetitive_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", "-", ".\n", "_"])
            for _ in range(num_words)
        )

    items = [(n, generate_repetitive_text(n)) for n in range(3, 30)]
    items += [
        (1, "ONE"),
        (30, None),
        (31, "?!"),
        (None, generate_text(6)),
        (32, generate_text(8)),
        (32, generate_text(8)),
        (32, generate_text(4, 500)),
    ]
    documents = [
        *make_edge_case_documents(),
        *((100 + n, generate_repetitive_text(5 * n)) for n in range(80)),
    ]
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=items)
    assert collect_sorted_rows(
        benchmark_overlap(spark, data_dir)
    ) == get_reference_rows(benchmark_overlap, data_dir)


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_finds_full_window_overlaps_at_any_offset_and_ignores_shorter_ones(spark, gram):
    item_tokens = [f"w{n}" for n in range(40)]
    spans = [(start, length) for start in range(25) for length in (9, 10, 15)]
    rows = [
        (n, " ".join(["x", "y", *item_tokens[start : start + length], "z"]))
        for n, (start, length) in enumerate(spans)
    ]
    documents_df = make_df(spark, "documents", rows)
    benchmark_df = make_df(spark, "benchmark", [(7, " ".join(item_tokens))])
    assert collect_sorted_rows(
        find_contamination(documents_df, benchmark_df, gram=gram)
    ) == [
        (
            n,
            length + 3,
            [{"start": 2, "end": 2 + length}] * (length > 9),
            ["7"] * (length > 9),
        )
        for n, (_, length) in enumerate(spans)
    ]


def test_empty_benchmark_flags_nothing_and_empty_corpus_returns_no_rows(
    spark, tmp_path
):
    clean_rows = collect_sorted_rows(
        benchmark_overlap(
            spark, write_corpus(tmp_path / "a", documents=[(1, "two words")])
        )
    )
    assert clean_rows == [(1, 2, 0, 0, hashlib.sha256(b"").hexdigest(), False)]
    assert (
        collect_sorted_rows(
            benchmark_overlap(
                spark, write_corpus(tmp_path / "b", benchmark=[(1, "two words")])
            )
        )
        == []
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    documents_df = make_df(
        spark,
        "documents",
        [(doc_id, generate_text(seed)) for doc_id in (1, None) for seed in (1, 2)],
    )
    clean_df = drop_contaminated(
        documents_df, make_df(spark, "benchmark", [(1, generate_text(2))])
    )
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, generate_text(1)),
        (1, generate_text(1)),
    ]
