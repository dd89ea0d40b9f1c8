"""Separate the effect of temperature on daily check-ins from the effects of the hotel and the weekday.

Demand is modelled as the product of a weight per hotel, per weekday and per temperature band, fitted by iterative
proportional fitting. Each hotel's days are aggregated into one row of at most 7 x 31 cells. A hotel's weight is
computed from its own row, so each iteration is a single pass with no join, and only the weekday and band weights are
held on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staymix.functions import doubles, exprs
from staymix.functions.weather import MAX_VALID_TEMP_C, MIN_VALID_TEMP_C, band_top
from staymix.operators.bookings import daily_checkins
from staymix.operators.weather import get_current_readings
from staymix.schemas import HOTEL_DAY_KEY
from staymix.sources.scratch import materialize
from staymix.sources.tables import read_tables

_WEEKDAYS = 7
_BAND_WIDTH = 5
_BANDS = (MAX_VALID_TEMP_C - MIN_VALID_TEMP_C) // _BAND_WIDTH + 1


def demand_factors(
    bookings: DataFrame, weather_log: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return the total demand and fitted weight of each hotel, weekday and band, over hotel days with a reading."""
    hotel_demand = materialize(
        _aggregate_hotel_demand(bookings, weather_log), "demand-cells"
    )
    weekday_weights = np.ones(_WEEKDAYS)
    band_weights = np.ones(_BANDS)
    for _ in range(iterations):
        weighted_hotels = _with_hotel_weight(
            hotel_demand, weekday_weights, band_weights
        )
        demand, exposure = _compute_marginals(weighted_hotels)
        weekday_weights = _safe_divide(demand.sum(axis=1), exposure @ band_weights)
        band_weights = _safe_divide(demand.sum(axis=0), weekday_weights @ exposure)
    levels = hotel_demand.selectExpr("inline(cells)").selectExpr(
        "demand",
        f"""stack(2,
            'weekday', weekday + 1L, {doubles(weekday_weights)}[weekday],
            'band', band * {_BAND_WIDTH}L + {MIN_VALID_TEMP_C}, {doubles(band_weights)}[band]) AS (factor, level, weight)""",
    )
    shared_factors = levels.groupBy("factor", "level").agg(
        *exprs("sum(demand) AS demand", "max(weight) AS weight")
    )
    return weighted_hotels.selectExpr(
        "'hotel' AS factor", "hotel_id AS level", "demand", "weight"
    ).union(shared_factors)


def temperature_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hotel, weekday and temperature factors of daily check-ins."""
    return demand_factors(*read_tables(spark, data_dir, "bookings", "weather_log"))


def _aggregate_hotel_demand(bookings: DataFrame, weather_log: DataFrame) -> DataFrame:
    """Aggregate each hotel's day count and demand by weekday and temperature band, both zero-indexed."""
    hotel_days = get_current_readings(weather_log).join(
        daily_checkins(bookings), HOTEL_DAY_KEY, "left"
    )
    band_expr = f"int(({band_top('avg_tmpr_c', _BAND_WIDTH)} - {MIN_VALID_TEMP_C}) DIV {_BAND_WIDTH}) AS band"
    cells = hotel_days.groupBy(*exprs("hotel_id", "weekday(day) AS weekday", band_expr))
    cell_totals = cells.agg(
        *exprs("count(*) AS days", "coalesce(sum(booking_cnt), 0) AS demand")
    )
    return cell_totals.groupBy("hotel_id").agg(
        *exprs(
            "collect_list(struct(weekday, band, days, demand)) AS cells",
            "sum(demand) AS demand",
        )
    )


def _with_hotel_weight(
    hotel_demand: DataFrame, weekday_weights: np.ndarray, band_weights: np.ndarray
) -> DataFrame:
    expected = f"cell.days * {doubles(weekday_weights)}[cell.weekday] * {doubles(band_weights)}[cell.band]"
    weight = f"coalesce(try_divide(demand, aggregate(cells, 0D, (so_far, cell) -> so_far + {expected})), 0D)"
    return hotel_demand.selectExpr("*", f"{weight} AS weight")


def _compute_marginals(weighted_hotels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return weekday-by-band matrices of demand and exposure (days multiplied by hotel weight)."""
    cells = weighted_hotels.selectExpr("weight", "inline(cells)").groupBy(
        "weekday", "band"
    )
    demand, exposure = np.zeros((2, _WEEKDAYS, _BANDS))
    for weekday, band, checkins, weighted_days in cells.agg(
        *exprs("sum(demand)", "sum(days * weight)")
    ).collect():
        demand[weekday, band], exposure[weekday, band] = checkins, weighted_days
    return demand, exposure


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
