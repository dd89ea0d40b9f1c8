"""Tests for readers, writers, the keyed table and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql.conf import RuntimeConfig

from staymix.schemas import STAY_FIELDS
from staymix.session import configured
from staymix.sources import files
from staymix.sources.bookings import AVRO_FORMAT, read_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.locations import require_no_overlap
from staymix.sources.parquet import read_output, write_batch, write_table
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.streaming.replay import REPLAY_WAVES_CONF, Replay
from tests.builders import (
    make_booking,
    write_bookings_file,
    collect_sorted_rows,
    write_tables,
)


def open_table(spark, table_dir: Path, **options) -> KeyedTable:
    return KeyedTable(spark, str(table_dir), "id BIGINT, value INT", ["id"], **options)


def rows(spark, ids: range, value: int):
    return spark.range(ids.start, ids.stop).selectExpr("id", f"{value} AS value")


def test_avro_reader_skips_undeclared_fields_and_fills_missing_fields_with_null(
    spark, tmp_path
):
    bookings_df = read_bookings(
        spark,
        write_bookings_file(
            spark, tmp_path / "wide", [make_booking(1, "2016-08-04", 2, remark="hello")]
        ),
    )
    assert collect_sorted_rows(bookings_df) == [("2016-08-04", "2016-08-06", 0, 1)]
    bookings_df.write.format(AVRO_FORMAT).save(str(tmp_path / "narrow"))
    assert collect_sorted_rows(
        read_bookings(spark, str(tmp_path / "narrow"), ["id", *STAY_FIELDS]),
        "id",
        "hotel_id",
    ) == [(None, 1)]


def test_output_location_must_not_overlap_inputs(spark, tmp_path):
    source = tmp_path / "log"
    source.mkdir()
    (tmp_path / "link").symlink_to(source)
    for output in (
        f"{source}/",
        f"file://{source}",
        f"{source}/../log",
        f"{source}/inner",
        tmp_path,
        tmp_path / "link",
    ):
        with pytest.raises(ValueError):
            require_no_overlap(spark, str(output), str(source))
    with pytest.raises(ValueError):
        require_no_overlap(
            spark, "kafka://one:9092/weather", "kafka://two:9092,one:9092/weather"
        )
    require_no_overlap(
        spark, f"{source}_compacted", str(source), "kafka://one:9092/weather"
    )
    require_no_overlap(spark, "kafka://one:9092/compacted", "kafka://one:9092/weather")


def test_write_table_overwrites_existing_table_but_not_unrelated_files(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path))
    assert collect_sorted_rows(write_table(spark.range(1), str(tmp_path))) == [(0,)]
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_write_batch_skips_empty_batches_and_is_idempotent(spark, tmp_path):
    for batch_id, row_count in [(0, 2), (1, 0), (2, 1), (2, 1)]:
        write_batch(spark.range(row_count), batch_id, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == [
        "batch_id=0",
        "batch_id=2",
    ]
    assert collect_sorted_rows(
        read_output(spark, str(tmp_path), "batch_id INT, id BIGINT")
    ) == [(0, 0), (0, 1), (2, 0)]


def test_keyed_table_matches_dict_after_upserts_deletes_and_compaction(spark, tmp_path):
    expected = {}
    for version, ids in enumerate(
        [range(0, 6), range(4, 8), range(0, 0), range(2, 5), range(7, 9)]
    ):
        id_to_delete = 4 + version % 2
        open_table(spark, tmp_path, max_parts=3).upsert(
            rows(spark, ids, version), delete_if=f"id = {id_to_delete}"
        )
        expected |= dict.fromkeys(ids, version)
        if id_to_delete in ids:
            del expected[id_to_delete]
        table = open_table(spark, tmp_path)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.lookup(spark.range(3, 10))) == sorted(
            row for row in expected.items() if row[0] >= 3
        )
    assert all(
        value == version
        for _, value, version in collect_sorted_rows(table.read(with_version=True))
    )
    assert len(table.unused_parts()) == 3


def test_upsert_applies_each_version_once_and_rejects_older_versions(spark, tmp_path):
    open_table(spark, tmp_path).upsert(
        rows(spark, range(1), 1), version=3, note="first"
    )
    table = open_table(spark, tmp_path)
    table.upsert(rows(spark, range(1), 2), version=3, note="again")
    assert collect_sorted_rows(table.read()) == [(0, 1)]
    assert table.notes == {"note": "first"}
    with pytest.raises(ValueError):
        table.upsert(rows(spark, range(1), 2), version=2)


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    second_writer = open_table(spark, tmp_path)
    first_writer.upsert(rows(spark, range(1), 1))
    with pytest.raises(FileExistsError):
        second_writer.upsert(rows(spark, range(1), 2))
    assert collect_sorted_rows(open_table(spark, tmp_path).read()) == [(0, 1)]


def test_scratch_tables_are_written_under_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        files.overlap(spark, checkpoint_dir, path)
        for path in materialized_df.inputFiles()
    )


def test_only_local_sessions_get_a_default_scratch_folder(spark, monkeypatch):
    context, checkpoint_dirs = spark.sparkContext, []
    monkeypatch.setattr(RuntimeConfig, "get", lambda *_: None)
    monkeypatch.setattr(context, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        context, "getCheckpointDir", lambda: next(iter(checkpoint_dirs), None)
    )
    monkeypatch.setattr(context, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "test")
    monkeypatch.setattr(context, "master", "local[2]")
    assert create_scratch_folder(spark, "test").startswith(checkpoint_dirs[0])


def test_replay_writes_each_row_once_in_delivery_order(spark, tmp_path):
    deliveries = [9, 1, 4, 1, 2]
    data_dir = write_tables(
        tmp_path / "data",
        bookings=[make_booking(1, "2016-08-04", 1, delivery_no=n) for n in deliveries],
    )
    with configured(spark, {REPLAY_WAVES_CONF: "3"}):
        waves = Replay(spark, data_dir).booking_waves(["delivery_no"])
        snapshots = [
            [
                n
                for (n,) in collect_sorted_rows(
                    read_bookings(spark, folder, ["delivery_no"])
                )
            ]
            for folder in waves
        ]
    assert snapshots == [[1, 1, 2], [1, 1, 2, 4], [1, 1, 2, 4, 9]]
