"""Impute missing check-in weather from the nearest hotel with a reading on the same day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.geo import (
    cartesian_km,
    chord_km,
    great_circle_km,
    has_valid_coordinates,
)
from staymix.operators.bookings import daily_checkins
from staymix.operators.nearest import NearestNeighbourSearch
from staymix.operators.weather import get_current_readings
from staymix.schemas import BOTH_YEARS, HOTEL_DAY_KEY
from staymix.sources.scratch import materialize
from staymix.sources.tables import read_tables


def impute_weather_from_nearest(
    bookings: DataFrame,
    log: DataFrame,
    hotels: DataFrame,
    years: Sequence[int] = BOTH_YEARS,
    radius_km: float = 10,
) -> DataFrame:
    """Return hotel-days with bookings but no reading, imputed from the nearest donor within ``radius_km``, if any.

    Ties are broken by lowest ``hotel_id``, so only that donor is searched among those with the same coordinates.
    """
    hotel_days = get_current_readings(log).join(
        daily_checkins(bookings, years), HOTEL_DAY_KEY, "full"
    )
    sites = hotels.selectExpr("hotel_id", "struct(latitude, longitude) AS site").filter(
        has_valid_coordinates("site")
    )
    enriched = materialize(hotel_days.join(sites, "hotel_id", "left"), "hotel-days")
    missing = enriched.filter("avg_tmpr_c IS NULL")

    by_site_day = enriched.filter(
        "avg_tmpr_c IS NOT NULL AND site IS NOT NULL"
    ).groupBy(*exprs("day", "site AS donor_site"))
    donors = by_site_day.agg(
        *exprs(
            "min(hotel_id) AS donor_hotel_id",
            "min_by(avg_tmpr_c, hotel_id) AS avg_tmpr_c",
        )
    )
    candidates = NearestNeighbourSearch(
        HOTEL_DAY_KEY, dimensions=3, reach=chord_km(radius_km), within=["day"]
    ).candidates(
        missing.filter("site IS NOT NULL").selectExpr(
            *HOTEL_DAY_KEY, "site", f"{cartesian_km('site')} AS origin"
        ),
        materialize(donors, "donors").selectExpr(
            "*", f"{cartesian_km('donor_site')} AS position"
        ),
    )
    distances = candidates.selectExpr(
        "*", f"{great_circle_km('site', 'donor_site')} AS distance_km"
    )
    by_hotel_day = distances.filter(f"distance_km <= {radius_km}").groupBy(
        *HOTEL_DAY_KEY
    )
    nearest = by_hotel_day.agg(
        *exprs("min(struct(distance_km, donor_hotel_id, avg_tmpr_c)) AS best")
    )
    return missing.join(nearest, HOTEL_DAY_KEY, "left").selectExpr(
        "hotel_id",
        "day AS checkin_date",
        "booking_cnt",
        "best.donor_hotel_id",
        "best.distance_km",
        "best.avg_tmpr_c",
    )


def nearest_hotel_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2016 and 2017 check-in days with no reading, imputed from a hotel within 10 km where possible."""
    return impute_weather_from_nearest(
        *read_tables(spark, data_dir, "bookings", "weather_log", "hotels")
    )
