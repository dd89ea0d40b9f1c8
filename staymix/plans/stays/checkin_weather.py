"""Enrich bookings with the check-in temperature, falling back to the hotel's most recent reading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.operators.bookings import prepare_stays
from staymix.operators.skew import lookup_join
from staymix.operators.weather import get_current_readings
from staymix.schemas import BOOKING_ORDER, BOTH_YEARS, STAY_FIELDS
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import write_table
from staymix.sources.scratch import create_scratch_folder
from staymix.sources.tables import table_paths

MAX_AGE_DAYS = 3


def with_recent_reading(
    bookings: DataFrame,
    log: DataFrame,
    years: Sequence[int] = BOTH_YEARS,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Return every booking with the latest reading as of check-in, at most ``max_age_days`` old, and its age.

    Readings are first forward-filled over missing days, which turns the as-of join into an equi-join.
    """
    gap_days_expr = (
        "datediff(lead(day) OVER (PARTITION BY hotel_id ORDER BY day), day) - 1"
    )
    readings = get_current_readings(log).selectExpr(
        "*", f"least({gap_days_expr}, {max_age_days}) AS lasts"
    )
    forward_filled = readings.selectExpr(
        "*", "explode(sequence(0, lasts)) AS reading_age_days"
    )
    daily_weather = forward_filled.selectExpr(
        "hotel_id",
        "date_add(day, reading_age_days) AS checkin_date",
        "avg_tmpr_c",
        "reading_age_days",
    )
    checkins = prepare_stays(bookings, years).select(
        "id", "delivery_no", "hotel_id", "checkin_date"
    )
    joined = lookup_join(checkins, daily_weather, ["hotel_id", "checkin_date"])
    return joined.select(*checkins.columns, "avg_tmpr_c", "reading_age_days")


def enrich_checkins(
    spark: SparkSession,
    bookings: str,
    weather: str,
    output: str,
    years: Sequence[int] = BOTH_YEARS,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Write the given years' bookings with their check-in temperature, or one up to ``max_age_days`` earlier."""
    require_no_overlap(spark, output, bookings, weather)
    bookings_df = read_bookings(spark, bookings, [*STAY_FIELDS, *BOOKING_ORDER])
    return write_table(
        with_recent_reading(bookings_df, read_log(spark, weather), years, max_age_days),
        output,
    )


def checkin_weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the 2016 and 2017 bookings with a temperature reading at most three days old at check-in."""
    output = create_scratch_folder(spark, "checkin-weather")
    return enrich_checkins(
        spark, *table_paths(data_dir, "bookings", "weather_log"), output
    )
