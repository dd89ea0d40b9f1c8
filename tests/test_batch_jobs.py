"""Tests for batch job outputs and for their behaviour on reruns and interruptions."""

from datetime import datetime
from pathlib import Path

import pytest

from staymix.plans.bookings.preparation import prepare_bookings
from staymix.plans.bookings.upsert import (
    open_booking_table,
    bookings_upsert,
    merge_deliveries,
)
from staymix.plans.bookings.validation import validate_bookings
from staymix.plans.profiles.repair import (
    publish_profile,
    open_published_profile_table,
    repair_profile,
)
from staymix.plans.profiles.table import (
    open_accumulated_profile_table,
    merge_year,
    profile_table_upsert,
)
from staymix.plans.profiles.yearly import (
    backfill_profiles,
    build_profile,
    build_profile_as_of,
)
from staymix.plans.weather.compaction import compact_log
from staymix.plans.weather.revisions import (
    merge_revisions,
    open_revised_weather_table,
    store_weather,
)
from staymix.plans.weather.validation import validate_log
from staymix.sources.tables import table_path, table_paths
from staymix.streaming.profile_update import stream_profile_update
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_booking,
    instant,
    write_bookings_file,
    write_log_file,
    make_weather_record,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_matches_reference_sql, select
from tests.failures import interrupted_before_publishing

_REBUILT_PROFILE_SQL = """
    SELECT hotel_id, withChildren, sum(COLUMNS('(data|stay)_cnt'))::INT, mode(stay_type ORDER BY tie_rank)
    FROM stays JOIN revised_newest USING (key) WHERE checkin_year = 2016 AND avg_tmpr_c > 0 GROUP BY ALL ORDER BY ALL
"""


def interrupt_before_publishing(job, *args) -> None:
    with interrupted_before_publishing(), pytest.raises(InterruptedError):
        job(*args)


def list_subdirectories(path: Path) -> list[str]:
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def test_compaction_is_idempotent_and_writes_one_record_per_key(
    spark, awkward_dir, tmp_path
):
    source_path = table_path(awkward_dir, "weather_log")
    compacted_path = str(tmp_path / "once")
    recompacted_path = str(tmp_path / "twice")
    compact_log(spark, source_path, compacted_path)
    compacted_rows = collect_sorted_rows(
        compact_log(spark, source_path, compacted_path), "key", "value"
    )
    published_df = spark.read.parquet(compacted_path)
    assert published_df.dtypes == [("key", "binary"), ("value", "binary")]
    assert published_df.count() == len(compacted_rows)
    assert (
        collect_sorted_rows(
            compact_log(spark, compacted_path, recompacted_path), "key", "value"
        )
        == compacted_rows
    )
    with pytest.raises(ValueError):
        compact_log(spark, compacted_path, compacted_path)


def test_prepare_bookings_overwrites_table_on_rerun(spark, tmp_path):
    bookings_path = write_bookings_file(
        spark,
        tmp_path / "in",
        [make_booking(1, f"{year}-08-04", 1) for year in (2015, 2016, 2017)],
    )
    assert prepare_bookings(spark, bookings_path, str(tmp_path / "out")).count() == 2
    assert list_subdirectories(tmp_path / "out") == [
        "checkin_year=2016",
        "checkin_year=2017",
    ]
    assert (
        prepare_bookings(spark, bookings_path, str(tmp_path / "out"), [2017]).count()
        == 1
    )


def test_as_of_profile_ignores_arrivals_and_corrections_after_cutoff(spark, tmp_path):
    cutoff = instant("2016-09-01")
    after_cutoff = instant("2016-09-01T00:00:00.000001")
    data_dir = write_tables(
        tmp_path / "data",
        bookings=[
            make_booking(1, "2016-08-04", 1, arrived_at=arrival)
            for arrival in (cutoff, after_cutoff)
        ],
        weather_log=[
            make_weather_record(1, "2016-08-04", 5, timestamp=cutoff),
            make_weather_record(1, "2016-08-04", -5, timestamp=after_cutoff),
        ],
    )
    input_paths = table_paths(data_dir, "bookings", "weather_log")
    profile_df = build_profile_as_of(
        spark, *input_paths, str(tmp_path / "out"), datetime(2016, 9, 1)
    )
    assert collect_sorted_rows(profile_df, "short_stay_cnt") == [(1,)]


def test_backfill_overwrites_only_requested_year_partitions(spark, tmp_path):
    days = ["2015-08-04", "2016-08-04", "2017-08-04"]
    weather_path = write_log_file(
        tmp_path / "log", [make_weather_record(1, day, 5) for day in days]
    )
    output_path = tmp_path / "out"
    backfill_profiles(
        spark,
        write_bookings_file(
            spark, tmp_path / "old", [make_booking(1, day, 1) for day in days]
        ),
        weather_path,
        str(output_path),
    )
    original_2015_files = set((output_path / "checkin_year=2015").iterdir())
    corrected_path = write_bookings_file(
        spark, tmp_path / "new", [make_booking(1, day, 1) for day in days[:2] * 2]
    )
    backfilled_df = backfill_profiles(
        spark, corrected_path, weather_path, str(output_path), [2016, 2017]
    )
    assert collect_sorted_rows(backfilled_df, "checkin_year", "short_stay_cnt") == [
        (2015, 1),
        (2016, 2),
    ]
    assert set((output_path / "checkin_year=2015").iterdir()) == original_2015_files


def test_valid_and_quarantined_bookings_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    bookings_path, hotels_path = table_paths(awkward_dir, "bookings", "hotels")
    result = validate_bookings(spark, bookings_path, hotels_path, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "verdict=passed"))
    input_df = spark.read.parquet(bookings_path)
    assert collect_sorted_rows(valid_df.select("reasons").distinct()) == [("",)]
    assert collect_sorted_rows(
        valid_df.union(result.rows).drop("reasons")
    ) == collect_sorted_rows(input_df)
    assert list(result.figures.values()) == [
        input_df.count(),
        valid_df.count(),
        result.rows.count(),
    ]


def test_valid_and_quarantined_weather_records_reconcile_with_input(spark, tmp_path):
    # The last record contains synthetic bytes that are not valid UTF-8.
    records = [
        *generate_edge_case_tables()["weather_log"],
        make_weather_record(
            1, "2016-08-04", 5, key=b"1/\xff", value=b"\xfe", log_partition=5
        ),
    ]
    weather_path = write_log_file(tmp_path / "log", records)
    result = validate_log(spark, weather_path, str(tmp_path / "checked"))
    valid_df = spark.read.parquet(str(tmp_path / "checked" / "verdict=passed"))
    assert collect_sorted_rows(valid_df.select("fault").distinct()) == [(None,)]
    assert collect_sorted_rows(
        valid_df.union(result.rows).drop("fault")
    ) == collect_sorted_rows(spark.read.parquet(weather_path))
    assert all(result.figures.values())
    assert sum(result.figures.values()) == len(records) - valid_df.count()


def test_merge_deliveries_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path
):
    bookings_path = table_path(awkward_dir, "bookings")
    table_dir = str(tmp_path)
    committed_rows = collect_sorted_rows(
        merge_deliveries(spark, bookings_path, table_dir, [6, 1])
    )
    interrupt_before_publishing(merge_deliveries, spark, bookings_path, table_dir, [5])
    assert (
        collect_sorted_rows(open_booking_table(spark, table_dir).read())
        == committed_rows
    )
    merge_deliveries(spark, bookings_path, table_dir, [5, 6])
    assert list(dict(open_booking_table(spark, table_dir).notes["deliveries"])) == [
        1,
        5,
        6,
    ]
    assert_matches_reference_sql(
        merge_deliveries(spark, bookings_path, table_dir), bookings_upsert, awkward_dir
    )


def test_merging_delivery_in_two_batches_matches_single_merge(spark, tmp_path):
    rows = [
        make_booking(1, "2016-08-04", 1, id=booking_id, delivery_no=delivery_no)
        for booking_id, delivery_no in [(1, 1), (1, 2), (2, 1), (1, 1)]
    ]
    table_dir = str(tmp_path / "table")
    for batch in (rows[:2], rows[2:]):
        merged_df = merge_deliveries(
            spark, write_bookings_file(spark, tmp_path / "in", batch), table_dir
        )
    assert collect_sorted_rows(
        merged_df, "id", "first_delivery_no", "delivery_no", "version_cnt"
    ) == [(1, 1, 2, 2), (2, 1, 1, 1)]
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        merge_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "whole"))
    )
    merge_deliveries(spark, str(tmp_path / "in"), table_dir)
    assert open_booking_table(spark, table_dir).version == 1


def test_profile_from_compacted_log_reflects_corrections_and_tombstones(
    spark, tmp_path
):
    day = "2016-08-04"
    compacted_path = str(tmp_path / "published")
    records = [
        make_weather_record(1, day, -5),
        make_weather_record(1, day, 5),
        make_weather_record(2, day, 5),
        make_weather_record(2, day, -5),
    ]
    records += [
        make_weather_record(3, day, 5),
        make_weather_record(3, day, 5, value=None),
    ]
    compact_log(spark, write_log_file(tmp_path / "log", records), compacted_path)
    bookings_path = write_bookings_file(
        spark,
        tmp_path / "in",
        [make_booking(hotel_id, day, 3) for hotel_id in (1, 1, 2, 3)],
    )
    profile_df = build_profile(
        spark, bookings_path, compacted_path, str(tmp_path / "profile"), compacted=False
    )
    assert collect_sorted_rows(profile_df) == [
        (1, False, 0, 0, 2, 0, 0, "Standard Stay")
    ]


def test_merge_year_is_idempotent_and_atomic(spark, awkward_dir, tmp_path):
    args = [
        spark,
        *table_paths(awkward_dir, "bookings", "weather_log", "profile_baseline"),
        str(tmp_path),
    ]
    merge_year(*args, 2016)
    interrupt_before_publishing(merge_year, *args, 2017)
    assert_matches_reference_sql(
        merge_year(*args, 2016), profile_table_upsert, awkward_dir
    )
    assert open_accumulated_profile_table(spark, str(tmp_path)).notes == {
        "years": [2016]
    }


def test_merge_revisions_is_idempotent_and_atomic(spark, awkward_dir, tmp_path):
    weather_path, revisions_path = table_paths(
        awkward_dir, "weather_log", "weather_revisions"
    )
    table_dir = str(tmp_path)
    columns = ("key", "value", "timestamp")
    initial_rows = collect_sorted_rows(
        store_weather(spark, weather_path, table_dir), *columns
    )
    interrupt_before_publishing(merge_revisions, spark, revisions_path, table_dir)
    assert (
        collect_sorted_rows(
            open_revised_weather_table(spark, table_dir).read(), *columns
        )
        == initial_rows
    )
    merged_rows = collect_sorted_rows(
        merge_revisions(spark, revisions_path, table_dir), *columns
    )
    assert (
        collect_sorted_rows(merge_revisions(spark, revisions_path, table_dir), *columns)
        == merged_rows
        != initial_rows
    )


def test_incremental_repairs_match_full_rebuild(spark, awkward_dir, tmp_path):
    input_paths = table_paths(awkward_dir, "bookings", "weather_log")
    table_dir = str(tmp_path / "profile")
    revisions = sorted(
        generate_edge_case_tables()["weather_revisions"],
        key=lambda row: row["log_offset"],
    )
    publish_profile(spark, *input_paths, table_dir)
    for batch in (revisions[:70], revisions[70:], []):
        changes_df = repair_profile(
            spark,
            *input_paths,
            write_log_file(tmp_path / "revisions", batch),
            table_dir,
        )
        assert changes_df.isEmpty() == (not batch)
    rebuilt_rows = [
        tuple(row.values()) for row in select(_REBUILT_PROFILE_SQL, awkward_dir)
    ]
    assert (
        collect_sorted_rows(open_published_profile_table(spark, table_dir).read())
        == rebuilt_rows
    )


def test_repair_deletes_group_with_no_remaining_bookings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        bookings=[make_booking(1, "2016-08-04", 1)],
        weather_log=[make_weather_record(1, "2016-08-04", 5)],
        weather_revisions=[make_weather_record(1, "2016-08-04", -5)],
    )
    input_paths = table_paths(data_dir, "bookings", "weather_log")
    table_dir = str(tmp_path / "profile")
    publish_profile(spark, *input_paths, table_dir)
    changes_df = repair_profile(
        spark, *input_paths, table_path(data_dir, "weather_revisions"), table_dir
    )
    assert collect_sorted_rows(changes_df) == [
        (1, False, 0, -1, 0, 0, 0, "Short Stay", None)
    ]
    assert open_published_profile_table(spark, table_dir).read().isEmpty()
