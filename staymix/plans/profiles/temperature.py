"""Report how profiles vary with check-in temperature, beyond the warm/cold split at zero degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.functions.stays import MOST_POPULAR_COLUMN, total
from staymix.functions.weather import band_top
from staymix.operators.bookings import prepare_stays
from staymix.operators.profiles import (
    add_up,
    count_daily_stays,
    with_most_popular_stay_type,
)
from staymix.operators.weather import temperatures
from staymix.schemas import BASELINE_YEAR, BOTH_YEARS, CHECKIN_KEY, GROUP
from staymix.sources.tables import read_tables

THRESHOLDS_C = (-5, 0, 5, 10, 15, 20)


def build_temperature_band_profiles(
    bookings: DataFrame, log: DataFrame, years: Sequence[int] = BOTH_YEARS
) -> DataFrame:
    """Count stay types by children flag and five-degree band from -20 to 40. Missing temperatures get a null band."""
    daily_counts = count_daily_stays(prepare_stays(bookings, years)).join(
        temperatures(log, years), CHECKIN_KEY, "left"
    )
    return with_most_popular_stay_type(
        add_up(
            daily_counts,
            f"{band_top('avg_tmpr_c', lowest=-20, highest=40)} AS band_top",
            "withChildren",
        )
    )


def sweep_thresholds(
    bookings: DataFrame,
    log: DataFrame,
    year: int = BASELINE_YEAR,
    thresholds: Sequence[int] = THRESHOLDS_C,
) -> DataFrame:
    """Return each group's booking count and most popular stay type per warm-day threshold, alongside the type at 0.

    Counts are pre-aggregated by the highest threshold each day exceeds, so only those sums are exploded to lower ones.
    """
    daily_counts = count_daily_stays(prepare_stays(bookings, [year])).join(
        temperatures(log, [year]), CHECKIN_KEY
    )
    cases = " ".join(
        f"WHEN avg_tmpr_c > {threshold} THEN {threshold}"
        for threshold in sorted(thresholds, reverse=True)
    )
    band_counts = add_up(
        daily_counts, *GROUP, f"CASE {cases} END AS exceeded"
    ).repartition(*GROUP)
    exploded = band_counts.selectExpr(
        "*", f"explode(array({', '.join(map(str, set(thresholds)))})) AS threshold_c"
    )
    profiles = with_most_popular_stay_type(
        add_up(exploded.filter("threshold_c <= exceeded"), "threshold_c", *GROUP)
    )
    at_zero_expr = f"max(IF(threshold_c = 0, {MOST_POPULAR_COLUMN}, NULL)) OVER (PARTITION BY {', '.join(GROUP)}) AS leader_at_zero"
    return profiles.selectExpr(
        "threshold_c",
        *GROUP,
        f"{total()} AS booking_cnt",
        MOST_POPULAR_COLUMN,
        at_zero_expr,
    )


def stay_mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 2016 and 2017 stay types by temperature band."""
    return build_temperature_band_profiles(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )


def warm_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2016 booking counts and most popular stay types for warm-day thresholds from -5 to 20 degrees."""
    return sweep_thresholds(*read_tables(spark, data_dir, "bookings", "weather_log"))
