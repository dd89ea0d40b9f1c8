"""Edge-case tests for date parsing, stay classification and weather payload parsing."""

import json
import random
from datetime import date

import pyarrow as pa
import pytest

from staymix.functions.dates import (
    in_years,
    week_start,
    parse_date,
    parse_timestamp,
    utc_date,
)
from staymix.functions.stays import (
    COUNT_COLUMNS,
    LONG,
    has_children,
    most_popular_label,
    stay_type,
)
from staymix.functions.weather import band_top, is_warm
from staymix.operators.weather import parse_payloads, with_temperature
from staymix.session import configured
from tests.builders import instant, payload, collect_sorted_rows


def assert_maps(spark, expression: str, expected: dict) -> None:
    """Assert that the SQL expression maps each key of ``expected``, supplied as column ``x``, to its value."""
    results = (
        spark.createDataFrame(pa.table({"x": list(expected)}))
        .selectExpr(f"{expression} AS y")
        .toArrow()
    )
    assert dict(zip(expected, results["y"].to_pylist())) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_handles_valid_partial_and_invalid_input(spark, ansi):
    valid = [
        "2016-08-04",
        "2016-8-4",
        " 2016-08-04\t",
        "2016-08-04T14:00:00",
        "2016-08-4 whenever",
    ]
    invalid = [
        None,
        "",
        "junk",
        "04.08.2016",
        "2016-02-30",
        "+2016-08-04",
        "02016-08-04",
        "2016-08T1",
        "    -2016",
    ]
    invalid += ["2016-08-04\x00", "2016-08-04\x7f", "2016-8-04\x7f", "\x002016-08-04"]
    partial = {"2016": date(2016, 1, 1), " 2016-8 ": date(2016, 8, 1)}
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark, parse_date("x"), dict.fromkeys(valid, date(2016, 8, 4)) | partial
        )
        assert_maps(spark, parse_date("x"), dict.fromkeys(invalid))


def test_year_filter_ignores_year_in_time_part(spark):
    assert_maps(
        spark,
        in_years("x", [2016]),
        {"2017-01-01 2016": False, " 2016": True, "2015-12-31": False},
    )


def test_timestamps_and_utc_dates_ignore_session_time_zone(spark):
    equivalent_timestamps = [
        "2016-10-07",
        " 2016-10-07 00:00:00 ",
        "2016-10-07T00:00Z",
        "2016-10-07T09:00:00+09:00",
        "2016-10-06T19:00-05",
    ]
    invalid = [None, "now", "10:00:00", "2016", "2016-10-07 25:00:00"]
    week_starts = {
        instant("1969-12-28T23:59:59.9"): date(1969, 12, 22),
        instant("2017-01-02"): date(2017, 1, 2),
    }
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_maps(
            spark,
            parse_timestamp("x"),
            dict.fromkeys(equivalent_timestamps, instant("2016-10-07"))
            | dict.fromkeys(invalid),
        )
        assert_maps(spark, week_start(utc_date("x")), week_starts)


def test_stay_type_rules_differ_only_for_zero_nights(spark):
    nights_by_label = {
        "Erroneous": [None, -1, 0, 31],
        "Short Stay": [1],
        "Standard Stay": [2, 7],
        "Standard Extended Stay": [8, 14],
        "Long Stay": [15, 30],
    }
    labels = {
        nights: label
        for label, durations in nights_by_label.items()
        for nights in durations
    }
    assert_maps(spark, stay_type("x"), labels)
    assert_maps(spark, stay_type("x", zero_nights=LONG), labels | {0: "Long Stay"})


def test_children_flag(spark):
    assert_maps(spark, has_children("x"), {None: False, -1: False, 0: False, 1: True})


def test_warm_threshold_and_temperature_bands(spark):
    assert_maps(spark, is_warm("x"), {None: False, -0.1: False, 0.0: False, 0.1: True})
    bands = {None: None, -999.0: -20, -5.0: -5, -4.9: 0, 0.0: 0, 0.1: 5, 1e300: 40}
    assert_maps(spark, band_top("x", lowest=-20, highest=40), bands)


@pytest.mark.parametrize(
    ("counts", "leader"),
    [
        ((2, 0, 0, 0, 2), "Long Stay"),
        ((3, 2, 2, 2, 2), "Erroneous"),
        ((0, 0, 1, 1, 1), "Standard Stay"),
        ((0,) * 5, "Short Stay"),
    ],
)
def test_most_popular_label_breaks_ties_by_shorter_stay(spark, counts, leader):
    counts_df = spark.range(1).selectExpr(
        *(f"{count} AS {name}" for count, name in zip(counts, COUNT_COLUMNS))
    )
    assert counts_df.selectExpr(most_popular_label()).first()[0] == leader


def test_type_mismatch_nulls_only_the_affected_field(spark):
    text = '{"id": 1, "Id": "1", "wthr_date": "x", "avg_tmpr_c": "5.5", "year": 2016, "more": {"day": "4"}}'
    parsed_df = parse_payloads(spark.createDataFrame(pa.table({"value": [text]})))
    assert collect_sorted_rows(parsed_df) == [(None, "x", None, "2016", None, None)]


def test_temperatures_match_strict_json_parser(spark):
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_temperature_strict(text: str) -> float | None:
        try:
            temperature = json.loads(text, parse_constant=reject_constant).get(
                "avg_tmpr_c"
            )
        except (ValueError, AttributeError):
            return None
        return temperature if type(temperature) in (int, float) else None

    # Fuzz the parser with synthetic, deliberately corrupted payloads.
    rng = random.Random(0)
    valid_payloads = [
        payload(12, "2016-08-04", 5.5),
        '{"station":{"avg_tmpr_c":[1,2]},"avg_tmpr_c":-3}',
    ]
    payloads = {
        '{"avg_tmpr_c":NaN}',
        '{"avg_tmpr_c":5,}',
        '{"avg_tmpr_c":5},null',
        '{"avg_tmpr_c":5}]',
        *valid_payloads,
    }
    payloads |= {
        '{"avg_tmpr_c":5},null] junk',
        '{"avg_tmpr_c":5},{"_end":0}] {}',
        '{"avg_tmpr_c":5,"_end":"x"}',
    }
    for text in valid_payloads * 2000:
        pos = rng.randrange(len(text) + 1)
        payloads.add(
            text[:pos]
            + rng.choice(["", *'{}[]",:\\ x1.e-'])
            + text[pos + rng.choice([0, 1, 99]) :]
        )
    parsed_df = with_temperature(
        spark.createDataFrame(
            pa.table({"text": list(payloads), "value": list(payloads)})
        )
    )
    assert dict(collect_sorted_rows(parsed_df)) == {
        text: parse_temperature_strict(text) for text in payloads
    }
