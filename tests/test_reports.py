"""Tests for each report against hand-computed results, plus invariants that must hold on any data."""

import math
from datetime import date

import pytest

from staymix.operators.weather import compact
from staymix.plans.bookings.amendments import booking_amendment_flows
from staymix.plans.bookings.losses import booking_attrition
from staymix.plans.profiles.late_arrivals import baseline_late_arrivals
from staymix.plans.profiles.temperature import warm_threshold_sweep
from staymix.plans.profiles.trends import (
    profile_monthly_running,
    profile_trailing_28_days,
    profile_year_over_year,
)
from staymix.plans.stages.counting import weather_join
from staymix.plans.stays.lengths import family_stay_contrast
from staymix.plans.stays.overlaps import guest_overlapping_stays
from staymix.plans.weather.daily import weather_spike_detection
from staymix.plans.weather.health import weather_log_health
from staymix.plans.weather.settling import weather_settling_time
from staymix.sources.tables import read_table
from tests.builders import (
    make_booking,
    instant,
    make_weather_record,
    collect_sorted_rows,
    write_tables,
)

SHORT, LONG = "Short Stay", "Long Stay"


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a query on the given rows. Without a weather log, every check-in day is warm."""

    def run_report(query, bookings=(), log=None) -> list[tuple]:
        weather_log = (
            [
                make_weather_record(row["hotel_id"], row["srch_ci"], 5)
                for row in bookings
            ]
            if log is None
            else log
        )
        return collect_sorted_rows(
            query(
                spark,
                write_tables(
                    tmp_path, bookings=list(bookings), weather_log=weather_log
                ),
            )
        )

    return run_report


def test_weather_join_counts_warm_records_and_uses_latest_temperature(report):
    day = "2016-08-04"
    log = [
        make_weather_record(1, day, 7, timestamp=instant("2016-09-01")),
        make_weather_record(1, day, 9),
        make_weather_record(1, day, -1),
        make_weather_record(2, day, 0),
    ]
    joined = report(
        weather_join,
        [make_booking(1, day, 1, id=1), make_booking(2, day, 1, id=2)],
        log,
    )
    assert joined == [(1, 1, day, False, SHORT, 2, 7.0)]


def test_attrition_assigns_first_matching_outcome_to_each_booking(report):
    day = "2016-08-04"
    bookings = [
        make_booking(None, day, 1, srch_ci="soon"),
        *(make_booking(hotel, day, 1) for hotel in (None, 1, 2, 3, 4, 4, 5)),
    ]
    log = [
        make_weather_record(2, day, "5"),
        make_weather_record(3, day, 5),
        make_weather_record(3, day, 0),
        make_weather_record(4, day, 0.1),
        make_weather_record(5, day, 30),
    ]
    assert report(booking_attrition, bookings, log) == [
        (None, "bad_checkin", 1, 0),
        (2016, "cold", 1, 1),
        (2016, "counted", 3, 2),
        (2016, "no_hotel", 1, 0),
        (2016, "no_temperature", 1, 1),
        (2016, "no_weather", 1, 1),
    ]


def test_log_health_counts_gaps_tombstones_superseded_and_late_records(report):
    log = [
        make_weather_record(1, "2016-08-04", 5, log_offset=10),
        make_weather_record(2, "2016-08-01", 5, log_offset=11, key=None),
        make_weather_record(3, "2016-08-01", 5, log_offset=15, timestamp=None),
        make_weather_record(
            1, "2016-08-04", 5, log_offset=20, log_partition=1, value=None
        ),
    ]
    assert report(weather_log_health, log=log) == [
        (0, 3, 10, 15, 3, 1, 0, 1, 1),
        (1, 1, 20, 20, 0, 0, 1, 0, 0),
    ]


def test_year_over_year_compares_volume_leader_and_stay_mix(report):
    stays = {
        1: ([1, 1, 1, 20], [1, 20, 20, 20]),
        2: ([1], []),
        3: ([], [20]),
        4: ([1], [1, 20]),
    }
    bookings = [
        make_booking(hotel, f"{year}-08-04", nights)
        for hotel, yearly_lengths in stays.items()
        for year, lengths in zip((2016, 2017), yearly_lengths)
        for nights in lengths
    ]
    assert report(profile_year_over_year, bookings) == [
        (1, False, 4, 4, SHORT, LONG, 0.5, "changed"),
        (2, False, 1, 0, SHORT, None, None, "gone"),
        (3, False, 0, 1, None, LONG, None, "new"),
        (4, False, 1, 2, SHORT, SHORT, 0.5, "same"),
    ]


def test_monthly_running_totals_include_empty_months(report):
    bookings = [
        make_booking(1, "2017-09-30", 1),
        *[make_booking(1, "2017-11-01", 20)] * 2,
        make_booking(1, "2018-01-01", 1),
    ]
    assert [row[2:] for row in report(profile_monthly_running, bookings)] == [
        (date(2017, 9, 1), 1, 0, 1, 0, 0, 0, SHORT),
        (date(2017, 10, 1), 0, 0, 1, 0, 0, 0, SHORT),
        (date(2017, 11, 1), 2, 0, 1, 0, 0, 2, LONG),
        (date(2017, 12, 1), 0, 0, 1, 0, 0, 2, LONG),
    ]


def test_trailing_window_spans_year_end_and_covers_exactly_28_days(report):
    bookings = [
        *[make_booking(1, "2016-12-20", 20)] * 2,
        make_booking(1, "2017-01-16", 1, 1),
        make_booking(1, "2017-01-17", 3),
    ]
    assert report(profile_trailing_28_days, bookings) == [
        (1, date(2016, 12, 20), 0, 0, 0, 0, 2, LONG),
        (1, date(2017, 1, 16), 0, 1, 0, 0, 2, LONG),
        (1, date(2017, 1, 17), 0, 1, 1, 0, 0, SHORT),
    ]


def test_family_contrast_computes_pearson_chi_squared(report):
    stays = {
        (1, 0): [1, 1, 1, 20],
        (1, 1): [1, 20, 20, 20],
        (2, 0): [1, 3],
        (2, 1): [1, 1, 3, 3],
        (3, 0): [1],
    }
    bookings = [
        make_booking(hotel, "2016-08-04", nights, children)
        for (hotel, children), lengths in stays.items()
        for nights in lengths
    ]
    contrasts = report(family_stay_contrast, bookings)
    assert contrasts == [
        pytest.approx((1, 8, 1, 2.0, math.sqrt(2 / 8))),
        pytest.approx((2, 6, 1, 0.0, 0.0)),
    ]


def test_threshold_sweep_keeps_only_days_strictly_above_threshold(report):
    days = {
        "2016-08-01": (0, [20, 20, 20]),
        "2016-08-02": (5, [3, 3]),
        "2016-08-03": (10, [1]),
    }
    bookings = [
        make_booking(1, day, nights)
        for day, (_, lengths) in days.items()
        for nights in lengths
    ]
    assert report(
        warm_threshold_sweep,
        bookings,
        [
            make_weather_record(1, day, temperature)
            for day, (temperature, _) in days.items()
        ],
    ) == [
        (-5, 1, False, 6, LONG, "Standard Stay"),
        (0, 1, False, 3, "Standard Stay", "Standard Stay"),
        (5, 1, False, 1, SHORT, "Standard Stay"),
    ]


def test_spike_requires_three_neighbours_and_deviation_over_twelve_degrees(report):
    temperatures = {1: [10, 11, 23.5, 12, 13], 2: [10, 11, 23, 12, 13], 3: [10, 50, 10]}
    log = [
        make_weather_record(hotel, f"2016-08-0{n}", value)
        for hotel in temperatures
        for n, value in enumerate(temperatures[hotel], 1)
    ]
    assert report(weather_spike_detection, log=log) == [
        (1, date(2016, 8, 3), 23.5, 11.0, 4)
    ]


def test_amendment_flows_ignore_duplicates_and_date_format_changes(report):
    versions = [
        make_booking(1, "2016-08-04", 1, id=1, delivery_no=1),
        make_booking(1, "2016-08-04", 1, id=1, delivery_no=2, srch_ci="2016-8-4"),
        make_booking(2, "2016-08-04", 20, id=1, delivery_no=3),
        *[make_booking(2, "2016-08-05", 20, 2, id=1, delivery_no=4)] * 2,
    ]
    assert report(booking_amendment_flows, versions, []) == [
        (LONG, LONG, 1, 0, 1, 0, 1),
        (SHORT, LONG, 1, 1, 0, 1, 0),
    ]


def test_settling_time_ends_at_last_warm_status_change(report):
    corrections = [("2016-08-02", 5), ("2016-08-11", -5), ("2016-08-31", -6)]
    log = [
        make_weather_record(1, "2016-08-01", temperature, timestamp=instant(timestamp))
        for timestamp, temperature in corrections
    ]
    log += [make_weather_record(hotel, "2016-08-01", 5) for hotel in (2, 3)]
    assert report(weather_settling_time, log=log) == [
        (date(2016, 8, 1), 3, 1, 1, 10, 10)
    ]


def test_overlap_matches_longest_earlier_stay_and_ignores_back_to_back_stays(report):
    stays = [
        ("2016-08-01", 10, 7),
        ("2016-08-02", 2, 7),
        ("2016-08-09", 5, 7),
        ("2016-08-14", 1, 7),
    ]
    stays += [("2016-08-02", 1, 8)]
    bookings = [
        make_booking(n, day, nights, id=n, user_id=user_id)
        for n, (day, nights, user_id) in enumerate(stays, 1)
    ]
    assert report(guest_overlapping_stays, bookings) == [
        (2, 7, 2, date(2016, 8, 2), 1, 1, 2),
        (3, 7, 3, date(2016, 8, 9), 1, 1, 2),
    ]


def test_early_baseline_cutoff_misses_late_bookings_groups_and_leader_changes(report):
    bookings = [
        make_booking(1, "2016-08-04", 1, delivery_no=1),
        make_booking(1, "2017-08-04", 1, delivery_no=2),
        *(make_booking(hotel, "2016-08-04", 20, delivery_no=3) for hotel in (1, 1, 2)),
    ]
    assert report(baseline_late_arrivals, bookings) == [
        (1, 1, 3, 1, 1),
        (2, 1, 3, 1, 1),
        (3, 4, 0, 0, 0),
    ]


def test_attrition_accounts_for_every_row(spark, awkward_dir):
    total_count = sum(
        count
        for (count,) in collect_sorted_rows(
            booking_attrition(spark, awkward_dir), "booking_cnt"
        )
    )
    assert total_count == read_table(spark, awkward_dir, "bookings").count()


def test_non_superseded_record_count_matches_compacted_log(spark, awkward_dir):
    partition_counts = collect_sorted_rows(
        weather_log_health(spark, awkward_dir), "record_cnt", "superseded_cnt"
    )
    retained_count = sum(
        record_count - superseded_count
        for record_count, superseded_count in partition_counts
    )
    assert (
        retained_count == compact(read_table(spark, awkward_dir, "weather_log")).count()
    )


def test_booking_count_never_increases_with_threshold(spark, awkward_dir):
    rows = collect_sorted_rows(
        warm_threshold_sweep(spark, awkward_dir),
        "hotel_id",
        "withChildren",
        "threshold_c",
        "booking_cnt",
    )
    assert all(
        lower[3] >= higher[3]
        for lower, higher in zip(rows, rows[1:])
        if lower[:2] == higher[:2]
    )
