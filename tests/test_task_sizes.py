"""Tests that task count, rather than task size, scales with input size without changing results."""

import re

import pytest

from staymix.operators.skew import (
    TASK_BYTES_CONF,
    HotKeys,
    salted_join,
    spread,
    estimate_task_count,
)
from staymix.plans.stays.lengths import guest_stay_preferences
from staymix.plans.stays.stay_weather import whole_stay_weather
from staymix.session import configured
from staymix.sources import files
from staymix.sources.tables import table_path
from tests.builders import collect_sorted_rows


def conf_for_task_count(spark, data_dir: str, table: str, task_count: int):
    """Return a context manager that sizes tasks so the table needs ``task_count`` of them and disables auto-broadcast."""
    bytes_per_task = (
        files.get_size_bytes(spark, table_path(data_dir, table)) // task_count + 1
    )
    return configured(
        spark,
        {
            TASK_BYTES_CONF: str(bytes_per_task),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def get_fixed_size_shuffles(df, capsys) -> list[tuple[str, int]]:
    """Return the partition keys and task count of each shuffle in the plan that has an explicit partition count."""
    df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    return [
        (keys, int(task_count))
        for keys, task_count in re.findall(
            r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY", plan
        )
    ]


def test_guest_aggregation_task_count_scales_with_bookings_size(
    spark, sample_dir, capsys
):
    expected = collect_sorted_rows(guest_stay_preferences(spark, sample_dir))
    for task_count in (6, 12):
        with conf_for_task_count(spark, sample_dir, "bookings", task_count):
            guests_df = guest_stay_preferences(spark, sample_dir)
            assert get_fixed_size_shuffles(guests_df, capsys) == [
                ("user_id, hotel_id", task_count),
                ("id", task_count),
            ]
            assert collect_sorted_rows(guests_df) == expected


def test_spread_skips_repartition_on_hot_key_to_preserve_partial_aggregation(
    spark, small_hot_keys, capsys
):
    skewed_df = spark.range(600).selectExpr("id", "least(id, 300) AS key")
    with configured(spark, {TASK_BYTES_CONF: "600"}):
        assert get_fixed_size_shuffles(spread(skewed_df, ["id"]), capsys) == [("id", 8)]
        assert get_fixed_size_shuffles(spread(skewed_df, ["key"]), capsys) == []


def test_estimate_task_count_returns_none_for_unknown_input_size(spark):
    assert (
        estimate_task_count(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id INT")
        )
        is None
    )


def test_stay_weather_join_task_count_scales_with_table_sizes(
    spark, sample_dir, capsys
):
    expected = collect_sorted_rows(whole_stay_weather(spark, sample_dir))
    smaller_table = min(
        "bookings",
        "weather_log",
        key=lambda name: files.get_size_bytes(spark, table_path(sample_dir, name)),
    )
    with conf_for_task_count(spark, sample_dir, smaller_table, 6):
        stays_df = whole_stay_weather(spark, sample_dir)
        task_counts = dict(get_fixed_size_shuffles(stays_df, capsys))
        assert (
            min(task_counts["id"], task_counts["hotel_id, day"]) == 6
            and task_counts["hotel_id, page"] >= 12
        )
        assert collect_sorted_rows(stays_df) == expected


@pytest.mark.parametrize("hot", [None, HotKeys("key = 3", shards=5)])
def test_salted_join_uses_requested_task_count_with_or_without_hot_keys(spark, hot):
    facts_df = spark.range(50).selectExpr("id", "least(id, 3) AS key")
    lookup_df = spark.range(4).selectExpr("id AS key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(facts_df, lookup_df, ["key"], hot, "inner", tasks=7)
        assert joined_df.rdd.getNumPartitions() == 7
        assert collect_sorted_rows(joined_df, "id", "key") == [
            (row_id, min(row_id, 3)) for row_id in range(50)
        ]
