"""Booked rooms and occupancy per hotel and night."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.operators.bookings import explode_stay_events, proper_stays
from staymix.schemas import HOTEL_DAY_KEY
from staymix.sources.tables import read_tables

# Each active stay's contribution to each metric.
_OCCUPANCY_METRICS = {
    "stay_cnt": "1",
    "family_cnt": "int(withChildren)",
    "booked_rooms": "greatest(srch_rm_cnt, 1)",
}


def compute_nightly_occupancy(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute current stay, family and room counts and the occupancy rate for each hotel and occupied night.

    A stay emits a positive delta at check-in and a negative one at check-out. Only the deltas are shuffled and summed
    per day. Their running totals are then forward-filled over the nights until the next change.
    """
    grouped_events = explode_stay_events(
        proper_stays(bookings, "withChildren", "srch_rm_cnt")
    ).groupBy(*HOTEL_DAY_KEY)
    daily_deltas = grouped_events.agg(
        *exprs(
            *(
                f"sum(direction * {metric_expr}) AS {name}"
                for name, metric_expr in _OCCUPANCY_METRICS.items()
            )
        )
    )
    day_window = "OVER (PARTITION BY hotel_id ORDER BY day)"
    running_totals = daily_deltas.selectExpr(
        *HOTEL_DAY_KEY,
        f"lead(day) {day_window} AS next_change",
        *(f"sum({name}) {day_window} AS {name}" for name in _OCCUPANCY_METRICS),
    )
    occupied = running_totals.filter("stay_cnt > 0").join(
        hotels.filter("room_cnt > 0"), "hotel_id", "left"
    )
    nights = occupied.selectExpr(
        "*", "explode(sequence(0, datediff(next_change, day) - 1)) AS later"
    )
    return nights.selectExpr(
        "hotel_id",
        "date_add(day, later) AS night",
        *_OCCUPANCY_METRICS,
        "booked_rooms / room_cnt AS occupancy",
    )


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's occupancy per night."""
    return compute_nightly_occupancy(
        *read_tables(spark, data_dir, "bookings", "hotels")
    )
