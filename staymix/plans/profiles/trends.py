"""Profile trends over time. Windows run over daily or monthly counts, so their size is bounded by the date range."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.dates import parse_date
from staymix.functions.stays import COUNT_COLUMNS, most_popular_label, sum_counts, total
from staymix.operators.profiles import (
    add_up,
    count_warm_day_stays,
    with_most_popular_stay_type,
)
from staymix.schemas import BASELINE_YEAR, GROUP, UPDATE_YEAR
from staymix.sources.tables import read_tables


def compare_years(
    bookings: DataFrame,
    log: DataFrame,
    old_year: int = BASELINE_YEAR,
    new_year: int = UPDATE_YEAR,
) -> DataFrame:
    """Compare each group's volume and top stay type in two years. ``mix_shift`` is the share that changed type."""
    counts = count_warm_day_stays(bookings, log, [old_year, new_year]).selectExpr(
        "*", f"year({parse_date('srch_ci')}) AS year"
    )
    pivoted = counts.groupBy(*GROUP).agg(
        *exprs(
            *sum_counts(f"year = {old_year}", "old_"),
            *sum_counts(f"year = {new_year}", "new_"),
        )
    )
    old_total_col = f"cnt_{old_year}"
    new_total_col = f"cnt_{new_year}"
    share_diff_expr = " + ".join(
        f"abs(try_divide(old_{column}, {old_total_col}) - try_divide(new_{column}, {new_total_col}))"
        for column in COUNT_COLUMNS
    )
    comparison = pivoted.selectExpr(
        "*",
        f"{total('old_')} AS {old_total_col}",
        f"{total('new_')} AS {new_total_col}",
    ).selectExpr(
        *GROUP,
        old_total_col,
        new_total_col,
        f"IF({old_total_col} > 0, {most_popular_label('old_')}, NULL) AS leader_{old_year}",
        f"IF({new_total_col} > 0, {most_popular_label('new_')}, NULL) AS leader_{new_year}",
        f"({share_diff_expr}) / 2 AS mix_shift",
    )
    status_expr = f"""CASE
        WHEN {old_total_col} = 0 THEN 'new'
        WHEN {new_total_col} = 0 THEN 'gone'
        WHEN leader_{old_year} = leader_{new_year} THEN 'same'
        ELSE 'changed'
    END"""
    return comparison.selectExpr("*", f"{status_expr} AS status")


def build_month_end_profiles(
    bookings: DataFrame,
    log: DataFrame,
    start_year: int = BASELINE_YEAR,
    end_year: int = UPDATE_YEAR,
) -> DataFrame:
    """Build each group's cumulative profile at every month end, from its first booking through ``end_year``.

    Running totals are computed over the months that have bookings, then forward-filled over the months that don't.
    """
    counts = count_warm_day_stays(bookings, log, range(start_year, end_year + 1))
    monthly_counts = add_up(
        counts, *GROUP, f"trunc({parse_date('srch_ci')}, 'month') AS month"
    )
    month_window = f"OVER (PARTITION BY {', '.join(GROUP)} ORDER BY month)"
    running_totals = monthly_counts.selectExpr(
        *GROUP,
        "month",
        f"coalesce(add_months(lead(month) {month_window}, -1), make_date({end_year}, 12, 1)) AS unchanged_until",
        f"{total()} AS added",
        *(f"sum({column}) {month_window} AS {column}" for column in COUNT_COLUMNS),
    )
    forward_filled = running_totals.selectExpr(
        "*", "explode(sequence(0, int(months_between(unchanged_until, month)))) AS idle"
    )
    month_exprs = [
        "add_months(month, idle) AS month_start",
        "IF(idle = 0, added, 0) AS month_cnt",
    ]
    return with_most_popular_stay_type(
        forward_filled.selectExpr(*GROUP, *month_exprs, *COUNT_COLUMNS)
    )


def build_rolling_profiles(
    bookings: DataFrame, log: DataFrame, window_days: int = 28
) -> DataFrame:
    """Build a profile over the trailing ``window_days`` calendar days per hotel and day with a counted check-in."""
    daily_counts = add_up(
        count_warm_day_stays(bookings, log),
        "hotel_id",
        f"{parse_date('srch_ci')} AS checkin_date",
    )
    trailing_window = f"OVER (PARTITION BY hotel_id ORDER BY unix_date(checkin_date) RANGE {window_days - 1} PRECEDING)"
    return with_most_popular_stay_type(
        daily_counts.selectExpr(
            "hotel_id",
            "checkin_date",
            *(
                f"sum({column}) {trailing_window} AS {column}"
                for column in COUNT_COLUMNS
            ),
        )
    )


def profile_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 2016 and 2017 profiles."""
    return compare_years(*read_tables(spark, data_dir, "bookings", "weather_log"))


def profile_monthly_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of the cumulative profile for 2016 and 2017."""
    return build_month_end_profiles(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )


def profile_trailing_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's rolling 28-day profile."""
    return build_rolling_profiles(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )
