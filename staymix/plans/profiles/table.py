"""Maintain a cumulative profile table across years. Unlike a profile update, it retains groups with no new bookings."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import sum_counts
from staymix.operators.profiles import (
    add_up,
    count_warm_day_stays,
    with_most_popular_stay_type,
)
from staymix.schemas import BASELINE_YEAR, GROUP, PROFILE_SCHEMA
from staymix.sources.bookings import read_bookings
from staymix.sources.keyed_table import VERSION_COLUMN, KeyedTable
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import read_profile, table_paths


def open_accumulated_profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the cumulative profile table. Its ``years`` metadata lists the years already merged."""
    return KeyedTable(spark, path, f"{PROFILE_SCHEMA}, action STRING", GROUP)


def merge_year(
    spark: SparkSession,
    bookings: str,
    weather: str,
    baseline: str,
    table: str,
    year: int = BASELINE_YEAR,
) -> DataFrame:
    """Idempotently merge a year's counts into a table initialized from the baseline.

    Returns the full table with each group's action in the latest merge: 'unchanged', 'updated' or 'inserted'.
    """
    require_no_overlap(spark, table, bookings, weather, baseline)
    target = open_accumulated_profile_table(spark, table)
    if not target.exists:
        target.upsert(
            read_profile(spark, baseline).selectExpr("*", "'unchanged' AS action"),
            years=[],
        )
    if year not in target.notes["years"]:
        counts = add_up(
            count_warm_day_stays(
                read_bookings(spark, bookings), read_log(spark, weather), [year]
            ),
            *GROUP,
        )
        target.merge(
            materialize(counts, "year-counts"),
            _add_counts,
            years=[*target.notes["years"], year],
        )
    action_expr = (
        f"IF({VERSION_COLUMN} = {target.version}, action, 'unchanged') AS action"
    )
    return target.read(with_version=True).selectExpr(
        f"* EXCEPT (action, {VERSION_COLUMN})", action_expr
    )


def profile_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline profile with the 2016 counts merged in."""
    input_paths = table_paths(data_dir, "bookings", "weather_log", "profile_baseline")
    return merge_year(
        spark, *input_paths, create_scratch_folder(spark, "profile-table")
    )


def _add_counts(rows: DataFrame) -> DataFrame:
    """Add each group's incoming counts, identified by a null ``action``, to its existing row, if any."""
    action_expr = "IF(count(action) > 0, 'updated', 'inserted') AS action"
    return with_most_popular_stay_type(
        rows.groupBy(*GROUP).agg(*exprs(*sum_counts(), action_expr))
    )
