"""Measure how long a day's warm/cold classification takes to stabilize, to decide when a profile can be published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.dates import utc_date
from staymix.operators.histograms import percentile, with_cumulative_frequency
from staymix.operators.running import before, split_hot_groups, with_running_aggregates
from staymix.operators.skew import find_hot_keys
from staymix.operators.weather import get_daily_records, with_verdict
from staymix.schemas import HOTEL_DAY_KEY, RECORD_ORDER
from staymix.sources.tables import read_table


def compute_settling_times(
    log_df: DataFrame, percentiles: Sequence[int] = (50, 99, 100)
) -> DataFrame:
    """Return, per month, the hotel-day count, how many were ever reclassified, and settling time percentiles in days.

    A classification is final as of the last record that changed it, or the day's first record if it never changed.
    Records without a timestamp are excluded.
    """
    records_df = get_daily_records(log_df.filter("timestamp IS NOT NULL"))
    blocks_df = split_hot_groups(
        with_verdict(records_df),
        HOTEL_DAY_KEY,
        RECORD_ORDER,
        find_hot_keys(records_df, HOTEL_DAY_KEY),
    )
    with_previous_df = with_running_aggregates(
        blocks_df, HOTEL_DAY_KEY, RECORD_ORDER, previous=before("max", "verdict")
    )
    changes_by_day = with_previous_df.filter(
        "NOT previous.warm <=> verdict.warm"
    ).groupBy(*HOTEL_DAY_KEY)
    days_df = changes_by_day.agg(
        *exprs("count(*) > 1 AS flipped", "max(timestamp) AS final_at")
    )
    bin_cols = exprs(
        "trunc(day, 'month') AS month_start",
        f"datediff({utc_date('final_at')}, day) AS wait",
    )
    histogram_df = days_df.groupBy(*bin_cols).agg(
        *exprs("count(*) AS frequency", "count_if(flipped) AS flipped_cnt")
    )
    percentile_exprs = (
        f"{percentile('wait', percent)} AS p{percent}_days" for percent in percentiles
    )
    by_month = with_cumulative_frequency(histogram_df, ["month_start"], "wait").groupBy(
        "month_start"
    )
    return by_month.agg(
        *exprs(
            "sum(frequency) AS day_cnt",
            "sum(flipped_cnt) AS flipped_cnt",
            *percentile_exprs,
        )
    )


def weather_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics on the number of days until the warm-day classification was final."""
    return compute_settling_times(read_table(spark, data_dir, "weather_log"))
