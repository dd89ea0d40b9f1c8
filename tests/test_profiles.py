"""Example-based and property-based tests for stay preparation, profiles, profile updates and log compaction."""

import random
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from staymix.functions.stays import MOST_POPULAR_COLUMN, STAY_TYPES
from staymix.operators.bookings import prepare_stays
from staymix.operators.profiles import build_stay_profile
from staymix.operators.weather import compact
from staymix.plans.profiles.update import build_updated_profile
from staymix.plans.weather.compaction import compact_export
from tests.builders import (
    make_baseline_row,
    make_booking,
    make_df,
    instant,
    make_weather_record,
    collect_sorted_rows,
)

FIRST, SECOND = 111111111, 111111112


def collect_profile_rows(spark, bookings, weather_records, **options):
    return collect_sorted_rows(
        build_stay_profile(
            make_df(spark, "bookings", bookings),
            make_df(spark, "weather_log", weather_records),
            2016,
            **options,
        )
    )


def updated(spark, bookings, weather_records, baseline_rows, **options):
    baseline_df = make_df(spark, "profile_baseline", baseline_rows).withColumnRenamed(
        "with_children", "withChildren"
    )
    return build_updated_profile(
        make_df(spark, "bookings", bookings),
        make_df(spark, "weather_log", weather_records),
        baseline_df,
        **options,
    )


def test_prepare_stays_filters_by_year_and_adds_children_flag_duration_and_join_key(
    spark,
):
    bookings = [
        make_booking(FIRST, "2020-08-04", 1),
        make_booking(FIRST, "2016-08-04", 1),
        make_booking(FIRST, "2016-08-04", 6),
        make_booking(SECOND, "2016-10-06", -47, 1),
        make_booking(SECOND, "2017-11-12", -449, 1),
    ]
    assert collect_sorted_rows(
        prepare_stays(make_df(spark, "bookings", bookings), [2016]),
        "withChildren",
        "durationOfStay",
        "key",
    ) == [
        (False, 1, "111111111/2016-08-04"),
        (False, 6, "111111111/2016-08-04"),
        (True, -47, "111111112/2016-10-06"),
    ]


def test_yearly_profile(spark):
    stays_by_reading = {
        (FIRST, "2016-08-04", 2.2): [(1, 0), (6, 0)],
        (FIRST, "2016-08-05", 10.1): [(10, 0)],
        (FIRST, "2016-08-10", 12.3): [(11, 0)],
        (SECOND, "2016-10-06", 1.02): [
            (-47, 1),
            (15, 20),
            (16, 42),
            (17, 13),
            (4, 1),
            (1, 0),
        ],
        (SECOND, "2016-10-07", 0.5): [(10, 0)],
    }
    bookings = [
        make_booking(hotel, day, *stay)
        for (hotel, day, _), stays in stays_by_reading.items()
        for stay in stays
    ]
    unmatched_bookings = [
        make_booking(SECOND, "2016-04-12", 1),
        make_booking(SECOND, "2016-04-13", 2),
    ]
    assert collect_profile_rows(
        spark,
        bookings + unmatched_bookings,
        [make_weather_record(*reading) for reading in stays_by_reading],
    ) == [
        (FIRST, False, 0, 1, 1, 2, 0, "Standard Extended Stay"),
        (SECOND, False, 0, 1, 0, 1, 0, "Short Stay"),
        (SECOND, True, 1, 0, 1, 0, 3, "Long Stay"),
    ]


def test_profile_update(spark):
    stays_by_reading = {
        (FIRST, "2017-09-12", 13.2): [],
        (FIRST, "2017-09-15", 11.1): [(10, 0)],
        (FIRST, "2017-10-03", 5.3): [(11, 0)],
        (SECOND, "2017-01-06", 6.02): [(10, 42), (8, 13), (1, 0)],
        (SECOND, "2017-12-07", 12.5): [],
    }
    bookings = [
        make_booking(hotel, day, *stay)
        for (hotel, day, _), stays in stays_by_reading.items()
        for stay in stays
    ]
    unmatched_bookings = [
        make_booking(SECOND, "2017-07-12", 1),
        make_booking(SECOND, "2017-11-16", 2),
    ]
    baseline_rows = [
        make_baseline_row(FIRST, False, (2, 3, 13, 12, 4), "Standard Extended Stay"),
        make_baseline_row(FIRST, True, (1, 1, 1, 1, 1), "Short Stay"),
        make_baseline_row(SECOND, True, (2, 3, 4, 15, 16), "Long Stay"),
        make_baseline_row(SECOND, False, (0, 200, 199, 23, 54), "Short Stay"),
    ]
    assert collect_sorted_rows(
        updated(
            spark,
            bookings + unmatched_bookings,
            [make_weather_record(*reading) for reading in stays_by_reading],
            baseline_rows,
        )
    ) == [
        (FIRST, False, 2, 3, 13, 14, 4, "Standard Extended Stay"),
        (SECOND, False, 0, 201, 199, 23, 54, "Short Stay"),
        (SECOND, True, 2, 3, 4, 17, 16, "Standard Extended Stay"),
    ]


def test_compact_export_keeps_latest_record_per_key(spark):
    dates_by_key = {
        FIRST: ["2016-10-07", "2016-08-04", "2016-08-05"],
        SECOND: ["2016-10-07", "2016-08-04", "2016-04-13"],
    }
    notices = [
        {"key": key, "value": f"of {day}", "timestamp": day}
        for key, days in dates_by_key.items()
        for day in days
    ]
    assert collect_sorted_rows(
        compact_export(make_df(spark, "hotel_notices", notices))
    ) == [
        ("111111111", "of 2016-10-07", instant("2016-10-07")),
        ("111111112", "of 2016-10-07", instant("2016-10-07")),
    ]


def test_only_uncompacted_log_double_counts_bookings_or_uses_stale_warm_readings(spark):
    bookings = [make_booking(1, "2016-08-04", 1), make_booking(2, "2016-08-04", 1)]
    weather_records = [
        make_weather_record(hotel, "2016-08-04", temperature)
        for hotel, temperature in [(1, 5), (1, 6), (2, 5), (2, 0)]
    ]
    assert [
        row[:4] for row in collect_profile_rows(spark, bookings, weather_records)
    ] == [(1, False, 0, 1)]
    uncompacted_rows = collect_profile_rows(
        spark, bookings, weather_records, compacted=False
    )
    assert [row[:4] for row in uncompacted_rows] == [(1, False, 0, 2), (2, False, 0, 1)]


def test_join_keys_are_matched_without_normalization(spark):
    bookings = [
        make_booking(hotel, "2016-08-04", 1, srch_ci=checkin)
        for hotel, checkin in enumerate(["2016-8-4"] * 2 + ["2016-08-04"])
    ]
    weather_records = [
        make_weather_record(0, "2016-08-04", 5, key=key)
        for key in ["0/2016-08-04", "1/2016-8-4", "02/2016-08-04"]
    ]
    assert [
        row[0] for row in collect_profile_rows(spark, bookings, weather_records)
    ] == [1]


def test_legacy_rules_count_zero_nights_as_long_once_per_warm_record(spark):
    weather_records = [
        make_weather_record(1, "2017-05-05", 5),
        make_weather_record(1, "2017-05-05", 6),
    ]
    result_df = updated(
        spark,
        [make_booking(1, "2017-05-05", 0)],
        weather_records,
        [],
        legacy_rules=True,
    )
    assert collect_sorted_rows(result_df) == [(1, False, 0, 0, 0, 0, 2, "Long Stay")]


def test_unordered_bookings_break_ties_by_baseline_label_then_shorter_stay(spark):
    bookings = [
        make_booking(hotel, "2017-05-05", nights, id=None, delivery_no=None)
        for hotel in (1, 2)
        for nights in (20, 1)
    ]
    weather_records = [make_weather_record(hotel, "2017-05-05", 5) for hotel in (1, 2)]
    result_df = updated(
        spark,
        bookings,
        weather_records,
        [make_baseline_row(1, False, [0] * 5, "Long Stay")],
    )
    assert collect_sorted_rows(result_df, "hotel_id", MOST_POPULAR_COLUMN) == [
        (1, "Long Stay"),
        (2, "Short Stay"),
    ]


def test_aggregated_update_matches_applying_bookings_sequentially(spark):
    rng = random.Random(0)
    histories = [
        history
        for length in range(1, 6)
        for history in product(STAY_TYPES, repeat=length)
    ]
    bookings, baseline_rows, expected = [], [], []
    for hotel, history in enumerate(histories):
        counts = Counter({stay_type: rng.randrange(3) for stay_type in STAY_TYPES})
        leader = rng.choice(STAY_TYPES)
        baseline_rows.append(
            make_baseline_row(hotel, False, counts.values(), leader.label)
        )
        for step, stay_type in enumerate(history):
            nights = stay_type.nights[0] if stay_type.nights else 0
            bookings.append(
                make_booking(
                    hotel,
                    "2017-05-05",
                    nights,
                    delivery_no=step // 2,
                    id=hotel * 2 + step % 2,
                )
            )
            counts[stay_type] += 1
            leader = max(leader, stay_type, key=counts.get)
        expected.append((hotel, False, *counts.values(), leader.label))
    rng.shuffle(bookings)
    weather_records = [
        make_weather_record(hotel, "2017-05-05", 5) for hotel in range(len(histories))
    ]
    assert (
        collect_sorted_rows(updated(spark, bookings, weather_records, baseline_rows))
        == expected
    )


_RECORDS = st.lists(
    st.fixed_dictionaries(
        {
            "key": st.sampled_from([None, "a", "A", "a "]),
            "value": st.sampled_from([None, "", "x", "y"]),
            "timestamp": st.sampled_from(
                [None, instant("1969-01-01"), instant("2016-01-01")]
            ),
            "log_partition": st.integers(0, 2),
            "log_offset": st.integers(0, 5),
        }
    ),
    unique_by=lambda row: (row["log_partition"], row["log_offset"]),
    min_size=4,
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(records=_RECORDS)
def test_compaction_keeps_latest_record_and_is_idempotent(spark, records):
    def get_sort_key(row: dict) -> tuple:
        return (
            row["timestamp"] or instant("1900-01-01"),
            row["log_offset"],
            row["log_partition"],
        )

    latest_by_key = {
        row["key"]: row["value"] for row in sorted(records, key=get_sort_key)
    }
    compacted_df = compact(make_df(spark, "weather_log", records))
    assert dict(collect_sorted_rows(compacted_df, "key", "value")) == latest_by_key
    assert collect_sorted_rows(compact(compacted_df)) == collect_sorted_rows(
        compacted_df
    )
