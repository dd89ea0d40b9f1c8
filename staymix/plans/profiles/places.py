"""Build profiles by city and country. Bookings are aggregated per hotel before joining the hotels table."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import COUNT_COLUMNS, STAY_TYPES, sum_counts, total
from staymix.operators.profiles import (
    add_up,
    count_warm_day_stays,
    with_most_popular_stay_type,
)
from staymix.schemas import BASELINE_YEAR, UPDATE_YEAR
from staymix.sources.tables import read_tables


def build_geo_rollup(
    bookings: DataFrame, log: DataFrame, hotels: DataFrame, year: int = BASELINE_YEAR
) -> DataFrame:
    """Roll up a year's profile by city, country and overall. Names are trimmed, lowercased and default to 'unknown'."""
    hotel_counts = add_up(count_warm_day_stays(bookings, log, [year]), "hotel_id")
    location_exprs = [
        f"coalesce(nullif(lower(trim({name})), ''), 'unknown') AS {name}"
        for name in ("country", "city")
    ]
    enriched = hotel_counts.join(hotels, "hotel_id", "left").selectExpr(
        *location_exprs, *COUNT_COLUMNS
    )
    level_expr = "CASE WHEN grouping(country) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'country' ELSE 'city' END AS level"
    rollup = enriched.rollup("country", "city").agg(
        *exprs(level_expr, "count(*) AS hotel_cnt", *sum_counts())
    )
    return with_most_popular_stay_type(
        rollup.select("level", "country", "city", "hotel_cnt", *COUNT_COLUMNS)
    )


def rank_top_hotels(
    bookings: DataFrame,
    log: DataFrame,
    hotels: DataFrame,
    year: int = UPDATE_YEAR,
    top_n: int = 10,
) -> DataFrame:
    """Return the top hotels by qualifying bookings per country and stay type, breaking ties by lowest ``hotel_id``.

    Spark also applies the rank limit before the shuffle, so even a large country shuffles only ``top_n`` rows per task.
    """
    hotel_counts = add_up(count_warm_day_stays(bookings, log, [year]), "hotel_id")
    stack_args = ", ".join(
        f"'{stay_type.label}', {stay_type.count}" for stay_type in STAY_TYPES
    )
    unpivoted = hotel_counts.join(
        hotels.filter("country IS NOT NULL"), "hotel_id"
    ).selectExpr(
        "country",
        "hotel_id",
        f"{total()} AS all_cnt",
        f"stack({len(STAY_TYPES)}, {stack_args}) AS (stay_type, booking_cnt)",
    )
    ranked = unpivoted.filter("booking_cnt > 0").selectExpr(
        "country",
        "stay_type",
        "row_number() OVER (PARTITION BY country, stay_type ORDER BY booking_cnt DESC, hotel_id) AS hotel_rank",
        "hotel_id",
        "booking_cnt",
        "booking_cnt / all_cnt AS type_share",
    )
    return ranked.filter(f"hotel_rank <= {top_n}")


def profile_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the 2016 profile to cities, countries and a grand total."""
    return build_geo_rollup(
        *read_tables(spark, data_dir, "bookings", "weather_log", "hotels")
    )


def top_hotels_by_stay_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hotels of 2017 for each country and stay type."""
    return rank_top_hotels(
        *read_tables(spark, data_dir, "bookings", "weather_log", "hotels")
    )
