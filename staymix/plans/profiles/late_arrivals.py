"""Assess when a year's profile is complete enough to freeze as a streaming baseline."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import (
    COUNT_COLUMNS,
    count_by_type,
    most_popular_label,
    total,
)
from staymix.operators.bookings import prepare_stays
from staymix.operators.tallies import preaggregate_warm_stays
from staymix.operators.weather import warm_days
from staymix.schemas import BASELINE_YEAR, GROUP
from staymix.sources.tables import read_tables


def measure_late_arrival_impact(
    bookings: DataFrame, log: DataFrame, year: int = BASELINE_YEAR
) -> DataFrame:
    """Compare the profile as of each delivery with the final profile.

    Reports the qualifying bookings seen and missed, the missing groups, and the groups with the wrong most popular
    stay type. Each group emits deltas only for its own deliveries, which are then summed. This keeps the windows at
    one row per delivery and avoids a cross join of groups and deliveries.
    """
    partial_counts = preaggregate_warm_stays(
        prepare_stays(bookings, [year]), warm_days(log, [year])
    )
    counts = partial_counts.groupBy(*GROUP, "delivery_no").agg(
        *exprs(*count_by_type(weight="booking_cnt"))
    )
    group_window, running_window = (
        f"OVER (PARTITION BY {', '.join(GROUP)} {order})"
        for order in ("", "ORDER BY delivery_no")
    )
    sum_exprs = [
        f"sum({column}) {window} AS {prefix}_{column}"
        for prefix, window in (("seen", running_window), ("final", group_window))
        for column in COUNT_COLUMNS
    ]
    mismatch_expr = (
        f"int({most_popular_label('seen_')} != {most_popular_label('final_')}) AS wrong"
    )
    deltas = counts.selectExpr("*", *sum_exprs).selectExpr("*", mismatch_expr)
    deltas = deltas.selectExpr(
        "delivery_no",
        f"{total()} AS bookings",
        f"int(row_number() {running_window} = 1) AS new_groups",
        f"wrong - lag(wrong, 1, 0) {running_window} AS newly_wrong",
    )
    metric_cols = deltas.columns[1:]
    padded = deltas.unionByName(
        bookings.select("delivery_no"), allowMissingColumns=True
    ).fillna(0, metric_cols)
    delivery_totals = padded.groupBy("delivery_no").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in metric_cols))
    )
    delivery_window = "OVER (ORDER BY delivery_no)"
    return delivery_totals.selectExpr(
        "delivery_no",
        f"sum(bookings) {delivery_window} AS seen_cnt",
        f"sum(bookings) OVER () - sum(bookings) {delivery_window} AS missed_cnt",
        f"sum(new_groups) OVER () - sum(new_groups) {delivery_window} AS missed_group_cnt",
        f"sum(newly_wrong) {delivery_window} AS wrong_leader_cnt",
    )


def baseline_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of late-arriving bookings on a 2016 baseline frozen after each delivery."""
    return measure_late_arrival_impact(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )
