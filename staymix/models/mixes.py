"""Compute each hotel's stay mix: the share of its bookings in each stay type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymix.functions.stays import TIE_BREAK_ORDER, total
from staymix.operators.profiles import add_up, count_warm_day_stays
from staymix.schemas import BOTH_YEARS
from staymix.sources.scratch import materialize


def compute_hotel_mixes(
    bookings: DataFrame,
    weather_log: DataFrame,
    years: Sequence[int] = BOTH_YEARS,
    min_bookings: int = 20,
) -> DataFrame:
    """Compute and materialize the ``mix`` of each hotel with at least ``min_bookings`` warm-day bookings.

    A mix is an array of five shares, ordered from short stays to erroneous ones.
    """
    hotel_counts = add_up(
        count_warm_day_stays(bookings, weather_log, years), "hotel_id"
    ).filter(f"{total()} >= {min_bookings}")
    shares = ", ".join(
        f"{stay_type.count} / {total()}" for stay_type in TIE_BREAK_ORDER
    )
    return materialize(
        hotel_counts.selectExpr("hotel_id", f"array({shares}) AS mix"), "mixes"
    )


def distance(left: str, right: str, dimensions: int = len(TIE_BREAK_ORDER)) -> str:
    """Return a SQL expression for the Euclidean distance between two arrays, by default two mixes."""
    squared_diffs = (
        f"pow({left}[{axis}] - {right}[{axis}], 2)" for axis in range(dimensions)
    )
    return f"sqrt({' + '.join(squared_diffs)})"
