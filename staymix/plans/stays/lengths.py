"""Length-of-stay reports: by guest, by number of nights, and with or without children."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import (
    COUNT_COLUMNS,
    MOST_POPULAR_COLUMN,
    count_by_type,
    is_valid_stay,
    sum_counts,
    total,
)
from staymix.operators.bookings import (
    filter_by_checkin_year,
    current_stays,
    prepare_stays,
)
from staymix.operators.histograms import percentile, with_cumulative_frequency
from staymix.operators.profiles import count_warm_day_stays, with_most_popular_stay_type
from staymix.operators.skew import spread
from staymix.operators.weather import warm_days
from staymix.schemas import BOTH_YEARS, CHECKIN_KEY, GROUP
from staymix.sources.tables import read_table, read_tables

_GUEST_HOTEL_KEY = ["user_id", "hotel_id"]


def build_guest_profiles(bookings: DataFrame) -> DataFrame:
    """Build a profile of each guest's current bookings, regardless of weather.

    Aggregating by guest and hotel first gives the distinct hotel count and reduces skew from high-volume agencies.
    """
    stays = current_stays(
        bookings, "user_id", "hotel_id", "checkin_date", "withChildren", "stay_type"
    )
    eligible_stays = stays.filter("user_id IS NOT NULL AND checkin_date IS NOT NULL")
    grouped_stays = spread(
        eligible_stays,
        _GUEST_HOTEL_KEY,
        like=filter_by_checkin_year(bookings).filter("user_id IS NOT NULL"),
    ).groupBy(*_GUEST_HOTEL_KEY)
    guest_hotel_counts = grouped_stays.agg(
        *exprs(
            *count_by_type(),
            "count_if(withChildren) AS family_cnt",
            "max(checkin_date) AS last",
        )
    )
    guest_counts = guest_hotel_counts.groupBy("user_id").agg(
        *exprs(
            *sum_counts(),
            "count(hotel_id) AS hotel_cnt",
            "sum(family_cnt) AS family_cnt",
            "max(last) AS last_checkin",
        )
    )
    return with_most_popular_stay_type(guest_counts).select(
        "user_id",
        *COUNT_COLUMNS,
        MOST_POPULAR_COLUMN,
        "hotel_cnt",
        "family_cnt",
        "last_checkin",
    )


def compute_stay_length_stats(
    bookings: DataFrame, log: DataFrame, years: Sequence[int] = BOTH_YEARS
) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and mode of stay length per group from a 30-bin histogram."""
    grouped_stays = prepare_stays(bookings, years).groupBy(
        *exprs(*CHECKIN_KEY, "withChildren", "durationOfStay AS nights")
    )
    preaggregated = grouped_stays.agg(
        *exprs(f"count_if({is_valid_stay('durationOfStay')}) AS frequency")
    ).filter("frequency > 0")
    bins = preaggregated.join(warm_days(log, years), CHECKIN_KEY).groupBy(
        *GROUP, "nights"
    )
    histogram = with_cumulative_frequency(
        bins.agg(*exprs("sum(frequency) AS frequency")), GROUP, "nights"
    )
    return histogram.groupBy(*GROUP).agg(
        *exprs(
            "sum(frequency) AS stay_cnt",
            "sum(nights * frequency) / sum(frequency) AS mean_nights",
            f"{percentile('nights', 50)} AS median_nights",
            f"{percentile('nights', 90)} AS p90_nights",
            "min(struct(-frequency, nights)).nights AS modal_nights",
        )
    )


def compute_family_chi_square(
    bookings: DataFrame, log: DataFrame, years: Sequence[int] = BOTH_YEARS
) -> DataFrame:
    """Compute Pearson's chi-square statistic and Cramér's V for stay type versus the children flag, per hotel.

    In a two-row contingency table with row totals A and B, column (a, b) adds ``(a*B - b*A)^2 / (A*B*(a + b))`` to the
    statistic. Unlike the expected-count formula, this is exactly zero when the two distributions are equal.
    """
    grouped_counts = count_warm_day_stays(bookings, log, years).groupBy("hotel_id")
    contingency_table = grouped_counts.agg(
        *exprs(*sum_counts("withChildren", "a_"), *sum_counts("NOT withChildren", "b_"))
    )
    eligible_hotels = contingency_table.selectExpr(
        "*", f"{total('a_')} AS a", f"{total('b_')} AS b"
    ).filter("a > 0 AND b > 0")
    terms = (
        f"coalesce(try_divide(pow(double(a_{column}) * b - double(b_{column}) * a, 2), a_{column} + b_{column}), 0)"
        for column in COUNT_COLUMNS
    )
    stats = eligible_hotels.selectExpr(
        "hotel_id",
        "a + b AS booking_cnt",
        f"{' + '.join(f'int(a_{column} + b_{column} > 0)' for column in COUNT_COLUMNS)} - 1 AS dof",
        f"({' + '.join(terms)}) / a / b AS chi_square",
    )
    return stats.selectExpr("*", "sqrt(chi_square / booking_cnt) AS cramers_v")


def guest_stay_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's preferred length of stay."""
    return build_guest_profiles(read_table(spark, data_dir, "bookings"))


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 2016 and 2017 stay length distribution by hotel and children flag."""
    return compute_stay_length_stats(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )


def family_stay_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stay type distributions with and without children at each hotel in 2016 and 2017."""
    return compute_family_chi_square(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )
