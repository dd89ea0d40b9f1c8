"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from staymix.operators.bookings import prepare_stays
from staymix.operators.profiles import build_stay_profile
from staymix.operators.weather import compact, get_current_readings
from staymix.plans.profiles.places import top_hotels_by_stay_type
from staymix.plans.profiles.update import build_updated_profile
from staymix.plans.stays.occupancy import nightly_occupancy
from staymix.plans.stays.stay_weather import whole_stay_weather
from staymix.plans.summaries.busiest import approx_busiest_hotel_days
from staymix.plans.weather.daily import (
    cold_spells,
    hotel_monthly_weather,
    weather_coverage_gaps,
)
from staymix.session import configured
from staymix.sources.tables import read_profile, read_tables, table_path


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs(spark, sample_dir):
    return read_tables(spark, sample_dir, "bookings", "weather_log")


def test_profile_prunes_columns_pushes_down_filter_and_joins_without_extra_shuffle(
    plan_of, inputs
):
    plan = plan_of(build_stay_profile(*inputs, 2016))
    assert (
        "ReadSchema: struct<srch_ci:string,srch_co:string,srch_children_cnt:int,hotel_id:bigint>"
        in plan
    )
    assert "StringContains(srch_ci,2016)" in plan
    assert plan.count("Exchange") == 3


def test_payload_is_parsed_once_after_compaction(plan_of, inputs):
    plan = plan_of(get_current_readings(inputs[1]), "formatted")
    assert plan.count("from_json") == 1
    assert plan.rindex("Exchange") < plan.index("from_json")


def test_compaction_uses_partial_aggregation_before_shuffle(plan_of, inputs):
    plan = plan_of(compact(inputs[1]))
    assert plan.index("Exchange") < plan.index("partial_max")


def test_prepare_stays_does_not_shuffle(plan_of, inputs):
    assert "Exchange" not in plan_of(prepare_stays(inputs[0], [2016]))


def test_profile_update_avoids_windows_forced_broadcasts_and_python_udfs(
    spark, plan_of, inputs, sample_dir
):
    plan = plan_of(
        build_updated_profile(
            *inputs, read_profile(spark, table_path(sample_dir, "profile_baseline"))
        )
    )
    assert not re.search("Window|Broadcast|Python", plan)


def test_ranking_applies_window_group_limit_before_shuffle(spark, plan_of, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(top_hotels_by_stay_type(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (hotel_monthly_weather, 3),
        (weather_coverage_gaps, 3),
        (cold_spells, 4),
        (nightly_occupancy, 4),
        (whole_stay_weather, 4),
        (approx_busiest_hotel_days, 2),
    ],
)
def test_reports_have_expected_shuffle_count_and_only_equi_joins(
    spark, plan_of, sample_dir, query, shuffles
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)
