"""Report how amendments move bookings between stay types, which distorts profiles that count every row."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.operators.bookings import classify
from staymix.sources.tables import read_table

# Maps each output count to the column it checks for changes.
_CHANGE_COUNT_COLUMNS = {
    "moved_hotel_cnt": "hotel_id",
    "moved_checkin_cnt": "checkin_date",
    "changed_nights_cnt": "durationOfStay",
    "changed_party_cnt": "withChildren",
}


def count_amendment_transitions(bookings: DataFrame) -> DataFrame:
    """Count amendments by old and new stay type, including how many change hotel, check-in, nights or children flag.

    An amendment is a booking version that differs from the previously delivered version in any of those fields. Rows
    are deduplicated first, so each booking's window has one row per delivery.
    """
    stay_expr = f"struct(stay_type, {', '.join(_CHANGE_COUNT_COLUMNS.values())}) AS new"
    versions = classify(bookings).selectExpr("id", "delivery_no", stay_expr).distinct()
    transitions = versions.selectExpr(
        "new", "lag(new) OVER (PARTITION BY id ORDER BY delivery_no) AS old"
    )
    group_keys = exprs(
        "old.stay_type AS old_stay_type", "new.stay_type AS new_stay_type"
    )
    change_exprs = (
        f"count_if(NOT old.{column} <=> new.{column}) AS {name}"
        for name, column in _CHANGE_COUNT_COLUMNS.items()
    )
    return (
        transitions.filter("old != new")
        .groupBy(*group_keys)
        .agg(*exprs("count(*) AS amendment_cnt", *change_exprs))
    )


def booking_amendment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amendments across all deliveries by old and new stay type."""
    return count_amendment_transitions(read_table(spark, data_dir, "bookings"))
