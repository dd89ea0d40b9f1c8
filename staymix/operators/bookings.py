"""Transform raw bookings into classified stays. Everything except the aggregations also supports streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymix.functions import evaluate_once, exprs
from staymix.functions.dates import in_years, parse_date
from staymix.functions.stays import (
    ERRONEOUS,
    StayType,
    has_children,
    is_valid_stay,
    stay_type,
)
from staymix.functions.weather import weather_key
from staymix.operators.latest import latest_per_key
from staymix.operators.skew import spread
from staymix.schemas import HOTEL_DAY_KEY


def filter_by_checkin_year(
    bookings: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return bookings that check in during ``years``, or all with a parseable check-in date if no years are given."""
    return bookings.filter(
        in_years("srch_ci", years) if years else f"{parse_date('srch_ci')} IS NOT NULL"
    )


def classify(bookings: DataFrame, zero_nights: StayType = ERRONEOUS) -> DataFrame:
    """Add ``checkin_date``, ``withChildren``, ``durationOfStay``, the weather join ``key`` and ``stay_type``."""
    with_checkin_date = bookings.selectExpr(
        "*", f"{parse_date('srch_ci')} AS checkin_date"
    )
    enriched = with_checkin_date.selectExpr(
        "*",
        f"{has_children('srch_children_cnt')} AS withChildren",
        f"datediff({parse_date('srch_co')}, checkin_date) AS durationOfStay",
        f"{weather_key('hotel_id', 'srch_ci')} AS key",
    )
    return enriched.selectExpr(
        "*", f"{stay_type('durationOfStay', zero_nights)} AS stay_type"
    )


def prepare_stays(
    bookings: DataFrame,
    years: Sequence[int] | None = None,
    zero_nights: StayType = ERRONEOUS,
) -> DataFrame:
    """Classify bookings that have a parseable check-in date, optionally filtered to the given check-in years."""
    return classify(filter_by_checkin_year(bookings, years), zero_nights)


def current_stays(bookings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate bookings by ``id``, keeping the latest delivery and the requested raw or classified columns.

    Rows are classified first so that dates are shuffled as numbers instead of strings.
    """
    versions = classify(bookings).selectExpr("id", "delivery_no", *columns)
    return latest_per_key(spread(versions, ["id"]), ["id"], ["delivery_no"])


def proper_stays(bookings: DataFrame, *columns: str) -> DataFrame:
    """Return valid current stays that have a hotel, with check-in date, duration and the requested columns."""
    stays = current_stays(
        bookings, "hotel_id", "checkin_date", "durationOfStay", *columns
    )
    return stays.filter(f"hotel_id IS NOT NULL AND {is_valid_stay('durationOfStay')}")


def daily_checkins(
    bookings: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Count booking rows per ``hotel_id`` and check-in ``day`` as ``booking_cnt``."""
    checkins = bookings.selectExpr("hotel_id", evaluate_once(day=parse_date("srch_ci")))
    date_filter = (
        f"year(day) IN ({', '.join(map(str, years))})" if years else "day IS NOT NULL"
    )
    return (
        checkins.filter(f"hotel_id IS NOT NULL AND {date_filter}")
        .groupBy(*HOTEL_DAY_KEY)
        .agg(*exprs("count(*) AS booking_cnt"))
    )


def explode_stay_events(stays: DataFrame) -> DataFrame:
    """Explode each stay into two rows: its check-in ``day`` with ``direction`` 1, and its check-out ``day`` with -1."""
    return stays.selectExpr(
        "*",
        "stack(2, checkin_date, 1, date_add(checkin_date, durationOfStay), -1) AS (day, direction)",
    )
