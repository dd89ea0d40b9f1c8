"""Tests for streaming jobs under restarts, replayed micro-batches, and split or out-of-order deliveries."""

import random
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from staymix.functions.stays import MOST_POPULAR_COLUMN
from staymix.schemas import STAY_FIELDS
from staymix.sources.bookings import AVRO_FORMAT
from staymix.sources.tables import table_path
from staymix.streaming import (
    amendments,
    chain,
    deduplication,
    delivery_profiles,
    delivery_quality,
    enrichment,
    expiry,
    feed_silence,
    idle_timeout,
    leader_alerts,
    live_weather,
    profile_update,
    weather_table,
    weekly,
)
from staymix.streaming.profile_table import read_profile_table
from staymix.streaming.run import Run
from tests.builders import (
    make_baseline_row,
    make_booking,
    make_df,
    instant,
    write_bookings_file,
    write_log_file,
    make_weather_record,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_matches_reference_sql
from tests.failures import (
    restamp_last_batch,
)

DAY = "2017-05-05"


def by_delivery(row: dict) -> int:
    return row["delivery_no"]


def baseline_year_first(row: dict) -> bool:
    return "2016" not in (row["srch_ci"] or "")


def any_order(_row: dict) -> int:
    return 0


@dataclass(frozen=True)
class StreamingJobCase:
    """A streaming job with its reference query, output reader, inputs, and the weakest input ordering it requires.

    ``published_last`` names the keyed table the job commits last in each micro-batch. A ``state_only`` job has no such
    table and relies on Spark's commit instead.
    """

    query: Callable
    start: Callable
    read: Callable[..., DataFrame]
    streamed: Sequence[str] = ("bookings",)
    static: Sequence[str] = ()
    order: Callable[[dict], object] = any_order
    outputs: Sequence[str] = ("output",)
    published_last: str | None = None
    state_only: bool = False


_WEATHER = ["weather_log"]
_SEEDED = ["weather_log", "profile_baseline"]
_JOBS = [
    StreamingJobCase(
        profile_update.stream_profile_update,
        profile_update.start_profile_update,
        profile_update.read_current_profile,
        static=_WEATHER,
        order=baseline_year_first,
    ),
    StreamingJobCase(
        delivery_profiles.stream_profile_per_batch,
        delivery_profiles.start_legacy_profile,
        delivery_profiles.read_deliveries,
        static=_WEATHER,
        order=baseline_year_first,
    ),
    StreamingJobCase(
        delivery_profiles.stream_profile_change_feed,
        delivery_profiles.start_change_feed,
        delivery_profiles.read_deliveries,
        static=_SEEDED,
        published_last="tallies",
    ),
    StreamingJobCase(
        expiry.stream_profile_expiry,
        expiry.start_expiring_profile,
        expiry.read_sessions,
        static=_SEEDED,
        published_last="output",
    ),
    StreamingJobCase(
        idle_timeout.stream_idle_timeout,
        idle_timeout.start_idle_timeout,
        lambda spark, output: idle_timeout.compute_total_counts(
            idle_timeout.read_session_changes(spark, output),
            spark.read.parquet(
                str(Path(output).with_name("checkpoint") / "frozen" / "baseline")
            ),
        ),
        static=_SEEDED,
        state_only=True,
    ),
    StreamingJobCase(
        chain.compact_publish_profile,
        chain.start_profile_chain,
        chain.read_chain_profile,
        static=_WEATHER,
        order=baseline_year_first,
        outputs=("published", "output"),
        published_last="tallies",
    ),
    StreamingJobCase(
        enrichment.stream_bookings_enrich,
        enrichment.start_enrichment,
        enrichment.read_enriched,
        static=_WEATHER,
    ),
    StreamingJobCase(
        leader_alerts.stream_leader_alerts,
        leader_alerts.start_leader_alerts,
        lambda spark, output: leader_alerts.read_alerts(spark, output).drop(
            "delivery_no"
        ),
        static=_SEEDED,
        published_last="output",
    ),
    StreamingJobCase(
        delivery_quality.stream_delivery_quality,
        delivery_quality.start_delivery_quality,
        delivery_quality.read_metrics,
    ),
    StreamingJobCase(
        deduplication.stream_bookings_dedup,
        deduplication.start_deduplication,
        deduplication.read_distinct_bookings,
        order=by_delivery,
    ),
    StreamingJobCase(
        weekly.stream_weekly_stay_counts,
        weekly.start_weekly_counts,
        weekly.read_weekly_counts,
        order=by_delivery,
        outputs=("output", "late"),
        published_last="output",
    ),
    StreamingJobCase(
        amendments.stream_profile_amendments,
        amendments.start_amended_profile,
        read_profile_table,
        static=_WEATHER,
        published_last="output",
    ),
    StreamingJobCase(
        live_weather.stream_profile_live_weather,
        live_weather.start_live_weather_profile,
        read_profile_table,
        streamed=("bookings", "weather_log"),
        published_last="ledger",
    ),
    StreamingJobCase(
        weather_table.stream_weather_compaction,
        weather_table.start_weather_table,
        weather_table.read_weather_table,
        streamed=_WEATHER,
    ),
    StreamingJobCase(
        feed_silence.stream_feed_silence_alerts,
        feed_silence.start_silence_alerts,
        feed_silence.read_silence_alerts,
        streamed=_WEATHER,
        published_last="output",
    ),
]
# Jobs that keep a journal use a fast path while deliveries arrive in order.
_STATE_TABLES = {
    delivery_profiles.start_change_feed: "tallies",
    leader_alerts.start_leader_alerts: "standings",
}
_JOBS += [
    replace(job, order=by_delivery, published_last=_STATE_TABLES[job.start])
    for job in _JOBS
    if job.start in _STATE_TABLES
]


def make_drain_run(base_dir: Path) -> Run:
    return Run(str(base_dir / "checkpoint"), drain=True)


@pytest.fixture
def one_hotel(tmp_path) -> tuple[str, str]:
    """Return the weather log and baseline paths for a hotel with one warm day and ten baseline short stays."""
    baseline_rows = [make_baseline_row(1, False, (0, 10, 0, 0, 0), "Short Stay")]
    data_dir = write_tables(
        tmp_path / "data",
        weather_log=[make_weather_record(1, DAY, 5)],
        profile_baseline=baseline_rows,
    )
    return table_path(data_dir, "weather_log"), table_path(data_dir, "profile_baseline")


def test_profile_update_runs_until_stopped_and_writes_only_changes(spark, tmp_path):
    weather = write_log_file(
        tmp_path / "log",
        [
            make_weather_record(hotel, day, 5)
            for hotel in (1, 2)
            for day in ("2016-05-05", DAY)
        ],
    )
    bookings = tmp_path / "bookings"
    output = tmp_path / "output"
    write_bookings_file(
        spark,
        bookings,
        [
            *[make_booking(1, "2016-05-05", 1)] * 10,
            make_booking(1, DAY, 1),
            make_booking(2, DAY, 1),
        ],
    )
    query = profile_update.start_profile_update(
        spark, str(bookings), weather, str(output), Run(str(tmp_path / "checkpoint"))
    )
    try:
        query.processAllAvailable()
        write_log_file(tmp_path / "log", [make_weather_record(1, DAY, -5)])
        for hotel in (3, 1):
            write_bookings_file(spark, bookings, [make_booking(hotel, DAY, 1)])
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    changes_df = profile_update.read_changes(spark, str(output))
    assert collect_sorted_rows(
        changes_df, "batch_id", "hotel_id", "short_stay_cnt"
    ) == [(0, 1, 11), (0, 2, 1), (2, 1, 12)]
    assert not (output / "batch_id=1").exists()
    assert (
        spark.read.parquet(str(output / "batch_id=0")).columns[2] == "batch_timestamp"
    )
    assert changes_df.select("batch_timestamp").distinct().count() == 2


def test_restart_rejects_output_from_another_checkpoint_and_changed_parameters(
    spark, tmp_path, one_hotel
):
    locations = (
        write_bookings_file(spark, tmp_path / "bookings", [make_booking(1, DAY, 1)]),
        one_hotel[0],
        str(tmp_path / "output"),
    )
    enrichment.start_enrichment(
        spark, *locations, make_drain_run(tmp_path)
    ).awaitTermination()
    with pytest.raises(ValueError, match="no progress to resume"):
        enrichment.start_enrichment(
            spark, *locations, make_drain_run(tmp_path / "other")
        )
    with pytest.raises(ValueError, match="can't resume"):
        enrichment.start_enrichment(
            spark, *locations, make_drain_run(tmp_path), year=2018
        )


def test_minimal_schema_counts_accumulate_in_profile_update_but_not_in_legacy_job(
    spark, tmp_path
):
    weather = write_log_file(
        tmp_path / "log",
        [
            make_weather_record(hotel, day, 5)
            for hotel in (1, 2)
            for day in ("2016-05-05", DAY)
        ],
    )
    bookings, main_output, legacy_output = (
        str(tmp_path / name) for name in ("bookings", "main", "legacy")
    )
    baseline_bookings = [make_booking(1, "2016-05-05", 1)] * 10
    for rows in (
        [
            *baseline_bookings,
            make_booking(1, DAY, 1),
            make_booking(2, DAY, 1, 1),
            make_booking(2, DAY, 1),
        ],
        [make_booking(1, DAY, 1)],
    ):
        make_df(spark, "bookings", rows).select(*STAY_FIELDS).write.save(
            bookings, AVRO_FORMAT, "append"
        )
        run_config = make_drain_run(tmp_path / "first")
        profile_update.start_profile_update(
            spark, bookings, weather, main_output, run_config, files_per_batch=1
        ).awaitTermination()
        delivery_profiles.start_legacy_profile(
            spark, bookings, weather, legacy_output, make_drain_run(tmp_path)
        ).awaitTermination()
    cumulative_df = profile_update.read_changes(spark, main_output).filter(
        "hotel_id = 1"
    )
    per_delivery_df = delivery_profiles.read_deliveries(spark, legacy_output).filter(
        "hotel_id = 1"
    )
    assert collect_sorted_rows(cumulative_df, "batch_id", "short_stay_cnt") == [
        (0, 11),
        (1, 12),
    ]
    assert collect_sorted_rows(per_delivery_df, "delivery_no", "short_stay_cnt") == [
        (0, 11),
        (1, 11),
    ]
    assert len(list(Path(main_output, "batch_id=0").glob("*.parquet"))) == 1


def test_idle_group_expires_once_drops_state_and_restarts_from_baseline(
    spark, tmp_path, one_hotel
):
    output = str(tmp_path / "output")
    run_config = make_drain_run(tmp_path)

    def process_booking(seconds: str, children: int) -> tuple[list, int]:
        row = make_booking(
            1, DAY, 1, children, arrived_at=instant(f"2017-06-01T00:00:{seconds}")
        )
        query = expiry.start_expiring_profile(
            spark,
            write_bookings_file(spark, tmp_path / "in", [row]),
            *one_hotel,
            output,
            run_config,
        )
        query.awaitTermination()
        closed_sessions = collect_sorted_rows(
            expiry.read_closed_sessions(spark, output), "withChildren", "short_stay_cnt"
        )
        return (
            closed_sessions,
            expiry.read_sessions(spark, output).filter("NOT expired").count(),
        )

    assert process_booking("00", children=0) == ([], 1)
    assert process_booking("02", children=0) == ([], 1)
    assert process_booking("04.001", children=1) == ([(False, 12)], 1)
    assert process_booking("05", children=0) == ([(False, 12)], 2)
    sessions = collect_sorted_rows(
        expiry.read_sessions(spark, output), "withChildren", "short_stay_cnt", "expired"
    )
    assert sessions == [(False, 11, False), (False, 12, True), (True, 1, False)]


def test_late_and_pre_epoch_arrivals_create_merge_and_reopen_sessions(
    spark, tmp_path, one_hotel
):
    output = str(tmp_path / "output")
    pre_epoch = instant("1969-12-31T23:59:59")
    times = [instant(f"2017-06-01T00:00:{second:02d}") for second in range(11)]
    steps = [
        ([times[10]], [(times[10], 11, False)]),
        (
            [pre_epoch, times[2], times[6]],
            [
                (pre_epoch, 11, True),
                (times[2], 11, True),
                (times[6], 11, True),
                (times[10], 11, False),
            ],
        ),
        ([times[4], times[8]], [(pre_epoch, 11, True), (times[10], 15, False)]),
    ]
    for arrival_times, expected_sessions in steps:
        bookings = write_bookings_file(
            spark,
            tmp_path / "in",
            [
                make_booking(1, DAY, 1, arrived_at=timestamp)
                for timestamp in arrival_times
            ],
        )
        expiry.start_expiring_profile(
            spark, bookings, *one_hotel, output, make_drain_run(tmp_path)
        ).awaitTermination()
        assert (
            collect_sorted_rows(
                expiry.read_sessions(spark, output),
                "last_arrived_at",
                "short_stay_cnt",
                "expired",
            )
            == expected_sessions
        )


def test_minimal_schema_rows_use_micro_batch_timestamp_as_arrival_time(
    spark, tmp_path, one_hotel
):
    bookings = str(tmp_path / "in")
    output = str(tmp_path / "output")
    run_config = make_drain_run(tmp_path)
    for copies in (2, 1):
        bookings_df = make_df(spark, "bookings", [make_booking(1, DAY, 1)] * copies)
        bookings_df.select(*STAY_FIELDS).write.save(bookings, AVRO_FORMAT, "append")
        expiry.start_expiring_profile(
            spark, bookings, *one_hotel, output, run_config, idle_ms=1
        ).awaitTermination()
    assert collect_sorted_rows(
        expiry.read_sessions(spark, output), "short_stay_cnt", "expired"
    ) == [(11, False), (12, True)]


def test_running_job_expires_idle_group_once_without_new_input(
    spark, tmp_path, one_hotel
):
    bookings = write_bookings_file(
        spark, tmp_path / "in", [make_booking(1, DAY, 1)] * 2
    )
    output = str(tmp_path / "output")

    def collect_changes() -> list[tuple]:
        rows = collect_sorted_rows(
            idle_timeout.read_session_changes(spark, output),
            "batch_id",
            "short_stay_cnt",
            "expired",
        )
        return [row[1:] for row in rows]

    query = idle_timeout.start_idle_timeout(
        spark, bookings, *one_hotel, output, Run(str(tmp_path / "checkpoint"))
    )
    try:
        deadline = time.monotonic() + 120
        while (
            not (query.lastProgress and (12, True) in collect_changes())
            and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
        last_batch_id = query.lastProgress.batchId
        while (
            query.lastProgress.batchId == last_batch_id and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    write_bookings_file(spark, tmp_path / "in", [make_booking(1, DAY, 1)])
    idle_timeout.start_idle_timeout(
        spark, bookings, *one_hotel, output, make_drain_run(tmp_path)
    ).awaitTermination()
    assert collect_changes() == [(12, False), (12, True), (11, False)]


def test_session_stays_in_state_store_until_empty_drain_times_it_out(
    spark, tmp_path, one_hotel
):
    rows = [
        make_booking(1, DAY, nights, 1, id=2**60 + n, delivery_no=None)
        for n, nights in enumerate([20, 1])
    ]
    bookings = write_bookings_file(spark, tmp_path / "in", rows)
    output = str(tmp_path / "output")
    run_config = make_drain_run(tmp_path)
    for expected_open_sessions in (1, 0):
        query = idle_timeout.start_idle_timeout(
            spark, bookings, *one_hotel, output, run_config, idle_ms=1
        )
        query.awaitTermination()
        assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
            expected_open_sessions
        ]
    changes = collect_sorted_rows(
        idle_timeout.read_session_changes(spark, output),
        "batch_id",
        MOST_POPULAR_COLUMN,
        "expired",
    )
    assert changes == [(0, "Long Stay", False), (1, "Long Stay", True)]


_STATEFUL_JOBS = (
    amendments.start_amended_profile,
    deduplication.start_deduplication,
    delivery_quality.start_delivery_quality,
)


@pytest.mark.parametrize(
    "job",
    [job for job in _JOBS if job.start in _STATEFUL_JOBS],
    ids=lambda job: job.start.__name__,
)
def test_non_increasing_batch_timestamps_do_not_affect_results(spark, tmp_path, job):
    deliveries = [
        [make_booking(1, DAY, nights, id=1, delivery_no=n)]
        for n, nights in enumerate([1, 1, 20])
    ]
    data_dir = write_tables(
        tmp_path / "data",
        bookings=sum(deliveries, []),
        weather_log=[make_weather_record(1, DAY, 5)],
    )
    static_paths = [table_path(data_dir, name) for name in job.static]
    output = str(tmp_path / "output")
    run_config = make_drain_run(tmp_path)
    for rows, shift_ms in zip(deliveries, [None, 0, -5000]):
        bookings = write_bookings_file(spark, tmp_path / "in", rows)
        if shift_ms is not None:
            with restamp_last_batch(run_config, shift_ms), pytest.raises(
                StreamingQueryException
            ):
                job.start(
                    spark, bookings, *static_paths, output, run_config
                ).awaitTermination()
        job.start(spark, bookings, *static_paths, output, run_config).awaitTermination()
    assert_matches_reference_sql(
        job.read(spark, output), job.query, data_dir, least_rows=1
    )


def test_group_is_deleted_when_amendment_moves_its_last_booking(
    spark, tmp_path, one_hotel
):
    output = str(tmp_path / "profile")
    for delivery_no, children in enumerate([0, 1]):
        bookings = write_bookings_file(
            spark,
            tmp_path / "in",
            [make_booking(1, DAY, 1, children, id=1, delivery_no=delivery_no)],
        )
        amendments.start_amended_profile(
            spark, bookings, one_hotel[0], output, make_drain_run(tmp_path)
        ).awaitTermination()
        assert collect_sorted_rows(
            read_profile_table(spark, output), "withChildren"
        ) == [(bool(children),)]


def test_late_weather_record_adds_pending_booking_and_cold_correction_retracts_it(
    spark, tmp_path
):
    bookings = write_bookings_file(spark, tmp_path / "in", [make_booking(1, DAY, 1)])
    output = str(tmp_path / "profile")
    for records, expected_group_count in [
        ([], 0),
        ([make_weather_record(1, DAY, 5)], 1),
        ([make_weather_record(1, DAY, 0)], 0),
    ]:
        weather = write_log_file(tmp_path / "log", records)
        live_weather.start_live_weather_profile(
            spark, bookings, weather, output, make_drain_run(tmp_path)
        ).awaitTermination()
        assert read_profile_table(spark, output).count() == expected_group_count


def test_leader_alert_is_retracted_when_rest_of_delivery_preserves_previous_leader(
    spark, tmp_path, one_hotel
):
    output = str(tmp_path / "alerts")
    long_stay_rows = [make_booking(1, DAY, 20, id=2)] * 11
    earlier_short_stay_rows = [make_booking(1, DAY, 1, id=1)]
    for rows, expected_alerts in [
        (long_stay_rows, [("Long Stay", 11)]),
        (earlier_short_stay_rows, []),
    ]:
        bookings = write_bookings_file(spark, tmp_path / "in", rows)
        leader_alerts.start_leader_alerts(
            spark, bookings, *one_hotel, output, make_drain_run(tmp_path)
        ).awaitTermination()
        assert (
            collect_sorted_rows(
                leader_alerts.read_alerts(spark, output), "new_leader", "new_leader_cnt"
            )
            == expected_alerts
        )


def test_closed_week_stay_counts_are_final_and_late_rows_go_to_side_output(
    spark, tmp_path
):
    output = str(tmp_path / "weeks")
    late_output = str(tmp_path / "late")
    batches = [
        [(1, "2017-01-02"), (1, "2017-01-23")],
        [(1, "2017-01-03"), (2, "2017-01-04")],
        [(1, "2017-01-05")],
    ]
    for batch in batches:
        rows = [
            make_booking(1, DAY, 1, delivery_no=delivery_no, date_time=instant(day))
            for delivery_no, day in batch
        ]
        bookings = write_bookings_file(spark, tmp_path / "in", rows)
        weekly.start_weekly_counts(
            spark, bookings, output, late_output, make_drain_run(tmp_path)
        ).awaitTermination()
    assert collect_sorted_rows(
        weekly.read_weekly_counts(spark, output), "short_stay_cnt", "late_cnt"
    ) == [(1, 0), (2, 2)]
    late_rows = collect_sorted_rows(
        weekly.read_late_bookings(spark, late_output), "date_time"
    )
    assert late_rows == [(instant("2017-01-04"),), (instant("2017-01-05"),)]


def test_silence_alert_opens_on_timeout_closes_on_resume_and_is_retracted_by_late_record(
    spark, tmp_path
):
    output = str(tmp_path / "alerts")
    silent_since = instant("2017-01-01")
    resumed_at = instant("2017-01-06")
    steps = [
        ([(1, silent_since), (2, instant("2017-01-04"))], []),
        ([(2, instant("2017-01-04T00:00:00.000001"))], [(1, silent_since, None)]),
        ([(1, resumed_at)], [(1, silent_since, resumed_at)]),
        ([(1, instant("2017-01-03"))], []),
    ]
    for events, expected_alerts in steps:
        weather = write_log_file(
            tmp_path / "log",
            [
                make_weather_record(hotel, DAY, 5, timestamp=timestamp)
                for hotel, timestamp in events
            ],
        )
        feed_silence.start_silence_alerts(
            spark, weather, output, make_drain_run(tmp_path)
        ).awaitTermination()
        assert (
            collect_sorted_rows(feed_silence.read_silence_alerts(spark, output))
            == expected_alerts
        )
