"""Report on bookings that are silently excluded from a profile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.dates import ISO_DATE, parse_date
from staymix.functions.weather import is_warm
from staymix.operators.bookings import filter_by_checkin_year
from staymix.operators.weather import temperatures
from staymix.schemas import BOTH_YEARS, CHECKIN_KEY
from staymix.sources.tables import read_tables

_OUTCOME_EXPR = f"""CASE
    WHEN checkin_year IS NULL THEN 'bad_checkin'
    WHEN hotel_id IS NULL THEN 'no_hotel'
    WHEN in_log IS NULL THEN 'no_weather'
    WHEN avg_tmpr_c IS NULL THEN 'no_temperature'
    WHEN {is_warm()} THEN 'counted'
    ELSE 'cold'
END"""


def count_by_exclusion_reason(bookings: DataFrame, log: DataFrame) -> DataFrame:
    """Count bookings and distinct hotels by check-in year and first matching exclusion reason."""
    daily_counts = bookings.groupBy(*CHECKIN_KEY).agg(*exprs("count(*) AS booking_cnt"))
    weather = temperatures(log).selectExpr("*", "true AS in_log")
    joined = daily_counts.join(weather, CHECKIN_KEY, "left").selectExpr(
        "*", f"year({parse_date('srch_ci')}) AS checkin_year"
    )
    by_hotel = joined.groupBy(
        *exprs("checkin_year", f"{_OUTCOME_EXPR} AS outcome", "hotel_id")
    )
    by_outcome = by_hotel.agg(*exprs("sum(booking_cnt) AS booking_cnt")).groupBy(
        "checkin_year", "outcome"
    )
    return by_outcome.agg(
        *exprs("sum(booking_cnt) AS booking_cnt", "count(hotel_id) AS hotel_cnt")
    )


def count_date_format_losses(
    bookings: DataFrame, log: DataFrame, years: Sequence[int] = BOTH_YEARS
) -> DataFrame:
    """Count non-ISO check-ins per hotel and year: total, already counted, and recoverable by normalizing the date.

    Each date is looked up in both its raw format and ``yyyy-MM-dd``, using a single join with the weather data.
    """
    non_iso = filter_by_checkin_year(
        bookings.filter(
            rf"hotel_id IS NOT NULL AND srch_ci NOT RLIKE r'^{ISO_DATE}\z'"
        ),
        years,
    )
    parsed = non_iso.selectExpr(
        "hotel_id", "srch_ci AS written", f"{parse_date('srch_ci')} AS day"
    )
    date_variants = parsed.selectExpr(
        "hotel_id", "day", "stack(2, written, 1, string(day), 0) AS (srch_ci, odd_cnt)"
    )
    variant_counts = date_variants.groupBy(*CHECKIN_KEY).agg(
        *exprs("min(day) AS day", "sum(odd_cnt) AS odd_cnt")
    )
    joined = variant_counts.join(temperatures(log, years), CHECKIN_KEY, "left")
    daily_counts = joined.groupBy("hotel_id", "day").agg(
        *exprs(
            "sum(odd_cnt) AS odd_cnt",
            f"sum(IF({is_warm()}, odd_cnt, 0)) AS counted_cnt",
            f"bool_or(srch_ci = string(day) AND {is_warm()}) AS warm_if_respelled",
        )
    )
    return daily_counts.groupBy(*exprs("hotel_id", "year(day) AS checkin_year")).agg(
        *exprs(
            "sum(odd_cnt) AS odd_cnt",
            "sum(counted_cnt) AS counted_cnt",
            "sum(IF(warm_if_respelled, odd_cnt - counted_cnt, 0)) AS recoverable_cnt",
        )
    )


def booking_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all booking rows by check-in year and outcome."""
    return count_by_exclusion_reason(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )


def date_spelling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2016 and 2017 bookings that miss the weather join only because of their date format."""
    return count_date_format_losses(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )
