"""Intermediate stages from the bookings-weather join to the updated profile."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import COUNT_COLUMNS, MOST_POPULAR_COLUMN, argmax_label
from staymix.functions.weather import is_warm
from staymix.operators.bookings import prepare_stays
from staymix.operators.profiles import (
    add_up,
    count_warm_day_stays,
    with_most_popular_stay_type,
)
from staymix.operators.skew import lookup_join
from staymix.operators.tallies import (
    join_baseline,
    holding_leader,
    tally_exprs,
    preaggregate_warm_stays,
)
from staymix.operators.weather import get_checkin_records, warm_days, with_temperature
from staymix.schemas import BASELINE_YEAR, CHECKIN_KEY, GROUP, RECORD_ORDER, UPDATE_YEAR
from staymix.sources.tables import read_profile, read_tables, table_path


def weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join 2016 bookings to warm records in the uncompacted log, adding the match count and latest temperature."""
    bookings, log = read_tables(spark, data_dir, "bookings", "weather_log")
    stays = prepare_stays(bookings, [BASELINE_YEAR]).select(
        "id", *CHECKIN_KEY, "withChildren", "stay_type"
    )
    warm_records = with_temperature(get_checkin_records(log, [BASELINE_YEAR])).filter(
        is_warm()
    )
    latest_temperature_expr = (
        f"max(struct({', '.join(RECORD_ORDER)}, avg_tmpr_c)).avg_tmpr_c AS avg_tmpr_c"
    )
    daily_weather = warm_records.groupBy(*CHECKIN_KEY).agg(
        *exprs("count(*) AS warm_record_cnt", latest_temperature_expr)
    )
    return lookup_join(stays, daily_weather, CHECKIN_KEY, "inner").select(
        *stays.columns, "warm_record_cnt", "avg_tmpr_c"
    )


def stay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's 2017 warm-day bookings by stay type, without the baseline."""
    return add_up(
        count_warm_day_stays(
            *read_tables(spark, data_dir, "bookings", "weather_log"), [UPDATE_YEAR]
        ),
        *GROUP,
    )


def stay_most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's most popular stay type in 2017 and its ``margin`` over the runner-up (0 for a tie)."""
    sorted_counts_expr = f"sort_array(array({', '.join(COUNT_COLUMNS)}), false)"
    return with_most_popular_stay_type(stay_counts(spark, data_dir)).selectExpr(
        *GROUP,
        MOST_POPULAR_COLUMN,
        f"{sorted_counts_expr}[0] - {sorted_counts_expr}[1] AS margin",
    )


def baseline_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline counts and top stay type of groups with 2017 warm-day bookings, defaulting missing values."""
    return _build_tallies_with_baseline(spark, data_dir).select(
        *GROUP, *(f"seed_{column}" for column in COUNT_COLUMNS), "seed_leader"
    )


def seeded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 2017 counts to the baseline counts as 64-bit integers."""
    return _build_tallies_with_baseline(spark, data_dir).selectExpr(
        *GROUP, *(f"seed_{column} + {column} AS {column}" for column in COUNT_COLUMNS)
    )


def sticky_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top stay type in the baseline, after the 2017 update, and recomputed from the totals."""
    recounted_leader_expr = argmax_label(
        lambda stay_type: f"seed_{stay_type.count} + {stay_type.count}"
    )
    leader_exprs = [
        "seed_leader",
        f"{holding_leader()} AS holding_leader",
        f"{recounted_leader_expr} AS recounted_leader",
    ]
    return _build_tallies_with_baseline(spark, data_dir).selectExpr(
        *GROUP, *leader_exprs
    )


def _build_tallies_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings, log = read_tables(spark, data_dir, "bookings", "weather_log")
    preaggregated = preaggregate_warm_stays(
        prepare_stays(bookings, [UPDATE_YEAR]), warm_days(log, [UPDATE_YEAR])
    )
    baseline = read_profile(spark, table_path(data_dir, "profile_baseline"))
    return join_baseline(
        preaggregated.groupBy(*GROUP).agg(*exprs(*tally_exprs())), baseline
    )
