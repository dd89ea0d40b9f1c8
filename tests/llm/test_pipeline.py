"""Per-stage and end-to-end tests of the corpus pipeline on synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from staymix.sources.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60 + doc_id), None, "ab"[doc_id % 2])
    for doc_id in range(100, 300)
]
# Synthetic low-quality, duplicate and benchmark-contaminated documents.
LOW_QUALITY_DOCS = [
    (doc_id, "!! ".join(generate_text(doc_id).upper().split()), None, "a")
    for doc_id in range(300, 340)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], None, "b"),
    (401, CLEAN_DOCS[-1][1] + " end", None, "a"),
]
CONTAMINATED_DOCS = [(402, f"{generate_text(402)} {generate_text(-1, 12)}", None, "a")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    labels = [
        *((row[0], 1) for row in CLEAN_DOCS[::2]),
        *((row[0], 0) for row in LOW_QUALITY_DOCS[::2]),
    ]
    documents = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    benchmark = [(1, generate_text(-1, 30))]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        benchmark=benchmark,
    )


def test_each_stage_handles_its_target_documents_despite_edge_cases_and_column_collisions(
    spark, data_dir
):
    documents_df = input_df = make_df(
        spark,
        "documents",
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            *make_edge_case_documents(),
        ],
    )
    stage_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_df.dtypes
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        stage_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(documents_df, "doc_id"))
        )
    retained_ids = [
        {doc_id for doc_id in id_counts if doc_id in range(100, 500)}
        for id_counts in stage_counts[:3]
    ]
    assert retained_ids == [
        {row[0] for row in rows}
        for rows in (
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        )
    ]
    assert [
        (id_counts[6], id_counts[7], id_counts[8]) for id_counts in stage_counts[:3]
    ] == [(2, 1, 2), (1, 0, 2), (1, 0, 2)]
    assert stage_counts[3].keys() < stage_counts[2].keys() and max(
        stage_counts[3][doc_id] for doc_id in range(100, 300)
    ) in (2, 3)
    assert (
        stage_counts[4] == stage_counts[3]
        and len(set(collect_sorted_rows(documents_df, "shard", "slot")))
        == stage_counts[3].total()
    )


def test_output_splits_clean_word_count_by_source_weight(spark, data_dir):
    word_counts = Counter()
    for source, text in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "source", "text"
    ):
        word_counts[source] += len(text.split())
    total_words = sum(len(row[1].split()) for row in CLEAN_DOCS)
    assert word_counts == pytest.approx(
        {"a": total_words / 3, "b": 2 * total_words / 3}, abs=180
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
