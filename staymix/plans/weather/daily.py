"""Weather time series reports per hotel: monthly summaries, coverage gaps, cold spells and spikes.

Bookings are pre-aggregated by hotel and day, so a hotel's window partition holds at most a couple of rows per
calendar day regardless of booking volume. Running totals are used instead of range joins.
"""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.weather import is_warm
from staymix.operators.bookings import daily_checkins, explode_stay_events, proper_stays
from staymix.operators.weather import get_current_readings
from staymix.schemas import HOTEL_DAY_KEY
from staymix.sources.tables import read_table, read_tables

_HOTEL_DAY_WINDOW = "OVER (PARTITION BY hotel_id ORDER BY day)"


def summarize_monthly_weather(bookings: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate temperatures, warm days, and warm- and cold-day check-ins for each hotel and month with a reading."""
    hotel_days = get_current_readings(log).join(
        daily_checkins(bookings), HOTEL_DAY_KEY, "left"
    )
    return hotel_days.groupBy(
        *exprs("hotel_id", "trunc(day, 'month') AS month_start")
    ).agg(
        *exprs(
            "int(count(*)) AS reading_days",
            f"int(count_if({is_warm()})) AS warm_days",
            "min(avg_tmpr_c) AS min_tmpr_c",
            "max(avg_tmpr_c) AS max_tmpr_c",
            "avg(avg_tmpr_c) AS mean_tmpr_c",
            f"coalesce(sum(booking_cnt) FILTER (WHERE {is_warm()}), 0) AS warm_checkins",
            f"coalesce(sum(booking_cnt) FILTER (WHERE NOT {is_warm()}), 0) AS cold_checkins",
        )
    )


def find_coverage_gaps(bookings: DataFrame, log: DataFrame) -> DataFrame:
    """Find the date gaps between each hotel's consecutive readings and count the check-ins in each gap."""
    hotel_days = (
        get_current_readings(log)
        .join(daily_checkins(bookings), HOTEL_DAY_KEY, "full")
        .fillna(0, "booking_cnt")
    )
    running_totals = hotel_days.selectExpr(
        "*", f"sum(booking_cnt) {_HOTEL_DAY_WINDOW} AS checkins_so_far"
    )
    gaps = running_totals.filter("avg_tmpr_c IS NOT NULL").selectExpr(
        "hotel_id",
        f"date_add(lag(day) {_HOTEL_DAY_WINDOW}, 1) AS gap_start",
        "date_sub(day, 1) AS gap_end",
        f"datediff(day, lag(day) {_HOTEL_DAY_WINDOW}) - 1 AS gap_days",
        f"checkins_so_far - booking_cnt - lag(checkins_so_far) {_HOTEL_DAY_WINDOW} AS booking_cnt",
    )
    return gaps.filter("gap_days > 0")


def find_freezing_spells(bookings: DataFrame, log: DataFrame) -> DataFrame:
    """Find each run of consecutive days at or below zero and count the current stays that overlap it.

    The count is the cumulative check-ins through the spell's last day minus the check-outs through its first day.
    """
    stay_events = explode_stay_events(proper_stays(bookings)).select(
        *HOTEL_DAY_KEY, "direction"
    )
    cold_readings = get_current_readings(log).filter(f"NOT {is_warm()}")
    hotel_days = (
        stay_events.unionByName(cold_readings, allowMissingColumns=True)
        .groupBy(*HOTEL_DAY_KEY)
        .agg(
            *exprs(
                "count_if(direction > 0) AS came",
                "count_if(direction < 0) AS left",
                "min(avg_tmpr_c) AS avg_tmpr_c",
            )
        )
    )
    running_totals = hotel_days.selectExpr(
        "*",
        f"sum(came) {_HOTEL_DAY_WINDOW} AS came_so_far",
        f"sum(left) {_HOTEL_DAY_WINDOW} AS left_so_far",
    )
    freezing_days = running_totals.filter("avg_tmpr_c IS NOT NULL").selectExpr(
        "*", f"unix_date(day) - row_number() {_HOTEL_DAY_WINDOW} AS spell"
    )
    spells = freezing_days.groupBy("hotel_id", "spell").agg(
        *exprs(
            "min(day) AS spell_start",
            "max(day) AS spell_end",
            "int(count(*)) AS spell_days",
            "min(avg_tmpr_c) AS min_tmpr_c",
            "max(came_so_far) - min(left_so_far) AS stay_cnt",
        )
    )
    return spells.drop("spell")


def detect_temperature_spikes(
    log: DataFrame,
    radius_days: int = 3,
    min_neighbours: int = 3,
    tolerance_c: float = 12,
) -> DataFrame:
    """Find outliers relative to the lower median of the surrounding days, such as Fahrenheit sent as Celsius."""
    window = "PARTITION BY hotel_id ORDER BY unix_date(day) RANGE BETWEEN"
    preceding_expr = f"collect_list(avg_tmpr_c) OVER ({window} {radius_days} PRECEDING AND 1 PRECEDING)"
    following_expr = f"collect_list(avg_tmpr_c) OVER ({window} 1 FOLLOWING AND {radius_days} FOLLOWING)"
    readings_with_neighbours = get_current_readings(log).selectExpr(
        "*", f"sort_array(concat({preceding_expr}, {following_expr})) AS neighbours"
    )
    readings_with_median = readings_with_neighbours.selectExpr(
        "hotel_id",
        "day AS wthr_date",
        "avg_tmpr_c",
        "get(neighbours, int((size(neighbours) - 1) DIV 2)) AS typical_c",
        "size(neighbours) AS neighbour_cnt",
    )
    return readings_with_median.filter(
        f"neighbour_cnt >= {min_neighbours} AND abs(avg_tmpr_c - typical_c) > {tolerance_c}"
    )


def hotel_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperatures and check-ins per hotel and month."""
    return summarize_monthly_weather(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each hotel's weather data and the number of bookings each excludes from the profile."""
    return find_coverage_gaps(*read_tables(spark, data_dir, "bookings", "weather_log"))


def cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's runs of freezing days and the number of overlapping stays."""
    return find_freezing_spells(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )


def weather_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than 12 degrees from the median of the three days on either side."""
    return detect_temperature_spikes(read_table(spark, data_dir, "weather_log"))
