"""Tests for streaming exact deduplication: reference SQL parity, restarts and collisions of truncated digests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staymix.llm.exact_dedup import exact_duplicates, read_decisions, start_exact_dedup
from staymix.streaming.run import Run
from tests.builders import collect_sorted_rows
from tests.failures import delete_last_commit
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_arrow_table,
    make_edge_case_documents,
    get_reference_rows,
    write_corpus,
)


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        exact_duplicates(spark, sample_dir)
    ) == get_reference_rows(exact_duplicates, sample_dir)


def test_edge_cases_match_reference_sql_and_longest_variant_is_kept(spark, tmp_path):
    variants = [(20, "ab c"), (21, "a b\tc"), (22, "a\nb c"), (23, "Abc"), (24, "ab c")]
    data_dir = write_corpus(
        tmp_path, documents=[*make_edge_case_documents(), *variants]
    )
    decisions = collect_sorted_rows(exact_duplicates(spark, data_dir))
    assert decisions == get_reference_rows(exact_duplicates, data_dir)
    assert [row[1:4] for row in decisions if row[0] in range(20, 25)] == [
        (21, 3, False),
        (21, 3, True),
        (21, 3, False),
        (23, 1, True),
        (24, 1, True),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(exact_duplicates(spark, write_corpus(tmp_path))) == []


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_state_persists_across_restarts_and_hash_collisions_do_not_merge_texts(
    spark, tmp_path, digest_bytes
):
    batches = [
        [
            (100 * batch_id + n, f"text {' ' * batch_id}{n + 20 * batch_id}")
            for n in range(40)
        ]
        for batch_id in range(2)
    ]
    landing_dir = tmp_path / "new documents"
    output_dir = str(tmp_path / "output")
    run_config = Run(str(tmp_path / "state"), drain=True)
    landing_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        table = make_arrow_table("documents", rows)
        extra_columns = {name: ["extra"] * len(rows) for name in CONFLICTING_COLUMNS}
        pq.write_table(
            pa.table(table.to_pydict() | extra_columns),
            landing_dir / f"{batch_id}.parquet",
        )
        if batch_id:
            delete_last_commit(run_config)
        start_exact_dedup(
            spark, str(landing_dir), output_dir, run_config, digest_bytes
        ).awaitTermination()
    expected = get_reference_rows(
        exact_duplicates, write_corpus(tmp_path / "all", documents=sum(batches, []))
    )
    assert (
        collect_sorted_rows(read_decisions(spark, output_dir).drop("locator"))
        == expected
    )
    assert (tmp_path / "output" / "collisions" / "batch_id=1").exists() == (
        digest_bytes == 1
    )
    digests = {row[4][: 2 * digest_bytes] for row in expected}
    assert spark.read.format("statestore").load(run_config.progress).count() == len(
        digests
    )
