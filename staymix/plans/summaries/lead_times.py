"""Booking lead times by stay type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.dates import lead_days
from staymix.operators.bookings import prepare_stays
from staymix.operators.histograms import percentile, with_cumulative_frequency
from staymix.schemas import BOTH_YEARS
from staymix.sources.tables import read_table

_SEGMENT_KEY = ["checkin_year", "stay_type", "withChildren"]


def compute_lead_time_quantiles(
    bookings: DataFrame,
    years: Sequence[int] = BOTH_YEARS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute percentiles of the days from booking to check-in, by year, stay type and children flag.

    Lead times are whole days, so a histogram with one bin per day is as compact and mergeable as a quantile sketch,
    and gives exact results.
    """
    stays = prepare_stays(bookings.filter("date_time IS NOT NULL"), years)
    lead_times = stays.selectExpr(
        "*", "year(checkin_date) AS checkin_year", f"{lead_days()} AS lead_days"
    )
    histogram = lead_times.groupBy(*_SEGMENT_KEY, "lead_days").agg(
        *exprs("count(*) AS frequency")
    )
    quantile_exprs = (
        f"{percentile('lead_days', percent)} AS p{percent}_days"
        for percent in percentiles
    )
    segments = with_cumulative_frequency(histogram, _SEGMENT_KEY, "lead_days").groupBy(
        *_SEGMENT_KEY
    )
    return segments.agg(*exprs("sum(frequency) AS booking_cnt", *quantile_exprs))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 90th and 99th percentile lead times for 2016 and 2017."""
    return compute_lead_time_quantiles(read_table(spark, data_dir, "bookings"))
