"""Tests that incremental job I/O scales with the size of the change rather than the size of the stored data."""

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from staymix.catalog import queries
from staymix.plans.weather import compaction
from staymix.session import configured
from staymix.sources.keyed_table import RANGE_BYTES_CONF, KeyedTable
from staymix.sources.scratch import materialize, scratch_scope
from staymix.sources.tables import table_paths
from staymix.streaming import lots
from staymix.streaming.delivery_profiles import start_change_feed
from staymix.streaming.leader_alerts import start_leader_alerts
from staymix.streaming.profile_update import start_profile_update
from staymix.streaming.run import Run
from tests.builders import (
    make_booking,
    write_bookings_file,
    write_log_file,
    make_weather_record,
    collect_sorted_rows,
    write_tables,
)

DAY = "2017-05-05"


def stored_rows(files: list[str]) -> int:
    return sum(pq.read_metadata(urlparse(file).path).num_rows for file in files)


@pytest.fixture
def large_table(spark, tmp_path) -> Iterator[KeyedTable]:
    """Yield a 100,000-row table split into about a dozen key ranges."""
    with configured(spark, {RANGE_BYTES_CONF: str(2**16)}):
        table_args = (spark, str(tmp_path), "id BIGINT, value INT", ["id"])
        KeyedTable(*table_args).upsert(
            spark.range(100_000).selectExpr(
                "id * 7919 % 100000 AS id", "hash(id) AS value"
            )
        )
        yield KeyedTable(*table_args)


def test_small_lookup_reads_only_matching_key_ranges(spark, large_table):
    matched_df = large_table.lookup(spark.range(0, 300_000, 99_999))
    assert collect_sorted_rows(matched_df, "id") == [(0,), (99_999,)]
    assert (
        len(matched_df.inputFiles()) == 2
        and stored_rows(matched_df.inputFiles()) < 25_000
    )
    assert large_table.lookup(spark.range(200_000, 200_010)).inputFiles() == []
    tail_df = large_table.between(99_990)
    assert (tail_df.count(), len(tail_df.inputFiles())) == (10, 1)
    assert large_table.unused_parts() == []


def test_small_upserts_compact_without_rewriting_base_files_or_losing_deletes(
    spark, large_table
):
    base_files = set(large_table.read().inputFiles())
    for key in range(7):
        large_table.upsert(
            spark.range(key, key + 1).selectExpr("id", "0 AS value"),
            delete_if="id % 2 = 0",
        )
    current_files = set(large_table.read().inputFiles())
    assert (
        base_files < current_files
        and len({Path(file).parent for file in current_files}) <= 5
    )
    assert collect_sorted_rows(large_table.between(0, 6)) == [(1, 0), (3, 0), (5, 0)]
    assert large_table.read().count() == 100_000 - 4


@pytest.mark.parametrize(
    ("start", "deliveries"), [(start_change_feed, 20), (start_leader_alerts, 8)]
)
def test_micro_batch_read_cost_does_not_grow_with_delivery_count(
    spark, tmp_path, monkeypatch, start, deliveries
):
    static_paths = table_paths(
        write_tables(tmp_path, weather_log=[make_weather_record(1, DAY, 5)]),
        "weather_log",
        "profile_baseline",
    )
    for delivery_no in range(deliveries):
        rows = [
            make_booking(1, DAY, 1, children, delivery_no=delivery_no)
            for children in (0, 1)
        ]
        bookings_path = write_bookings_file(spark, tmp_path / "in", rows)
    file_reads = []
    original_read = DataFrameReader.parquet
    run_config = Run(str(tmp_path / "checkpoint"), True, max_files=1, partitions=1)

    def spy_read_parquet(reader, *paths):
        df = original_read(reader, *paths)
        file_reads.extend(
            (len(list(Path(run_config.progress).glob("commits/[0-9]*"))), file)
            for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read_parquet)
    start(
        spark, bookings_path, *static_paths, str(tmp_path / "output"), run_config
    ).awaitTermination()
    files_per_batch = [
        [file for batch_id, file in file_reads if batch_id == target_id]
        for target_id in (2, 3, 4, deliveries - 1)
    ]
    for cost_fn in (len, stored_rows):
        assert (
            0 < cost_fn(files_per_batch[-1]) <= max(map(cost_fn, files_per_batch[:-1]))
        )


@pytest.mark.parametrize(
    ("threshold", "months"), [("10m", ["2017-05", "2017-06"]), ("-1", ["2017-05"])]
)
def test_micro_batch_prunes_weather_partitions_from_other_years(
    spark, tmp_path, monkeypatch, threshold, months
):
    weather_path = write_log_file(
        tmp_path / "log",
        [make_weather_record(1, day, 5) for day in ("2016-05-05", DAY, "2017-06-06")],
    )
    bookings_path = write_bookings_file(
        spark,
        tmp_path / "in",
        [make_booking(1, "2016-05-05", 1), make_booking(1, DAY, 1)],
    )
    scans, original_weigh_lots = [], lots.weigh_lots

    def spy_weigh_lots(lots_df, warm_weather_df):
        scans.append(
            warm_weather_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return original_weigh_lots(lots_df, warm_weather_df)

    monkeypatch.setattr(lots, "weigh_lots", spy_weigh_lots)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        run_config = Run(str(tmp_path / "checkpoint"), drain=True)
        start_profile_update(
            spark, bookings_path, weather_path, str(tmp_path / "output"), run_config
        ).awaitTermination()
    assert [scan.selectedPartitions().partitionCount() for scan in scans] == [
        len(months)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output")), "short_stay_cnt"
    ) == [(2,)]


def test_compaction_returns_published_output_without_rereading_source(spark, tmp_path):
    source_path = write_log_file(tmp_path / "log", [make_weather_record(1, DAY, 5)])
    compacted_df = compaction.compact_log(
        spark, source_path, str(tmp_path / "published")
    )
    assert compacted_df.count() == 1 and not any(
        source_path in file for file in compacted_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_file = materialize(spark.range(1), "outside").inputFiles()[0]
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1), "inside").inputFiles()[0]
    assert [
        Path(urlparse(file).path).exists() for file in (unscoped_file, scoped_file)
    ] == [True, False]
