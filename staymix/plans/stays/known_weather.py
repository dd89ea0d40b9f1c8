"""Measure how many bookings a streaming job misclassifies by using only the weather known at their arrival time."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.operators.bookings import filter_by_checkin_year
from staymix.operators.running import (
    before,
    split_hot_groups,
    overall,
    with_running_aggregates,
)
from staymix.operators.skew import find_hot_keys
from staymix.operators.weather import get_checkin_records, with_verdict
from staymix.schemas import CHECKIN_KEY, UPDATE_YEAR
from staymix.sources.tables import read_tables

# Weather records sort before booking arrivals with the same timestamp.
_TIMELINE_ORDER = ["timestamp", "is_arrival", "log_offset"]

_VERDICT_COUNT_CONDITIONS = {
    "confirmed_cnt": "warm_then AND warm_now",
    "missed_cnt": "NOT warm_then AND warm_now",
    "revoked_cnt": "warm_then AND NOT warm_now",
    "excluded_cnt": "NOT warm_then AND NOT warm_now",
}


def compare_arrival_and_current_weather(
    bookings: DataFrame, log: DataFrame, year: int = UPDATE_YEAR
) -> DataFrame:
    """Count bookings per hotel and delivery by whether the check-in day was warm as of arrival time and is warm now.

    Weather records and arrivals are unioned into one timeline per key to avoid a many-to-many join.
    """
    stays = filter_by_checkin_year(bookings.filter("hotel_id IS NOT NULL"), [year])
    grouped_stays = stays.groupBy(
        *exprs(*CHECKIN_KEY, "delivery_no", "arrived_at AS timestamp")
    )
    arrivals = grouped_stays.agg(
        *exprs("count(*) AS booking_cnt", "true AS is_arrival")
    )
    weather_records = get_checkin_records(log, [year])
    weather_events = with_verdict(weather_records).selectExpr(
        *CHECKIN_KEY, "timestamp", "log_offset", "false AS is_arrival", "verdict"
    )
    hot_keys = find_hot_keys(
        stays.select(*CHECKIN_KEY).union(weather_records.select(*CHECKIN_KEY)),
        CHECKIN_KEY,
    )
    timeline = arrivals.unionByName(weather_events, allowMissingColumns=True)
    blocks = split_hot_groups(timeline, CHECKIN_KEY, _TIMELINE_ORDER, hot_keys)
    timeline_with_weather = with_running_aggregates(
        blocks,
        CHECKIN_KEY,
        _TIMELINE_ORDER,
        known=before("max", "verdict"),
        newest=overall("max", "verdict"),
    )
    flagged_arrivals = timeline_with_weather.filter("is_arrival").selectExpr(
        "*",
        "known.timestamp IS NOT NULL AND known.warm AS warm_then",
        "coalesce(newest.warm, false) AS warm_now",
    )
    count_exprs = (
        f"sum(IF({condition}, booking_cnt, 0)) AS {name}"
        for name, condition in _VERDICT_COUNT_CONDITIONS.items()
    )
    return flagged_arrivals.groupBy("hotel_id", "delivery_no").agg(*exprs(*count_exprs))


def weather_known_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 2017 bookings whose warm-day status is confirmed or changed by later weather records."""
    return compare_arrival_and_current_weather(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )
