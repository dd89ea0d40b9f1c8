"""Count stays by type. Bookings are pre-aggregated per check-in day before the weather join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymix.functions import exprs
from staymix.functions.stays import (
    COUNT_COLUMNS,
    MOST_POPULAR_COLUMN,
    has_nonzero_count,
    count_by_type,
    most_popular_label,
    cast_counts_to_int,
    scale_counts,
    sum_counts,
)
from staymix.operators.bookings import prepare_stays
from staymix.operators.weather import warm_days
from staymix.schemas import CHECKIN_KEY, GROUP

_CHILDREN_FLAG_PREFIXES = {"false": "adults_", "true": "family_"}


def count_daily_stays(stays: DataFrame, weight: str = "1") -> DataFrame:
    """Count stays by type per ``hotel_id``, ``srch_ci`` and ``withChildren``, weighting each stay by ``weight``.

    The children flag is pivoted into columns for the aggregation and unpivoted afterwards. This keeps the result
    partitioned by the weather join key, with at most two rows per key.
    """
    count_exprs, flag_structs = [], []
    for flag, prefix in _CHILDREN_FLAG_PREFIXES.items():
        count_exprs += count_by_type(f"withChildren = {flag}", prefix, weight)
        flag_structs.append(
            f"struct({flag} AS withChildren, {', '.join(f'{prefix}{n} AS {n}' for n in COUNT_COLUMNS)})"
        )
    daily_counts = stays.groupBy(*CHECKIN_KEY).agg(*exprs(*count_exprs))
    return daily_counts.selectExpr(
        *CHECKIN_KEY, f"inline(array({', '.join(flag_structs)}))"
    ).filter(has_nonzero_count())


def join_warm_days(counts: DataFrame, warm_days_df: DataFrame) -> DataFrame:
    """Inner-join daily counts to ``warm_days`` and multiply them by each day's weight."""
    return counts.join(warm_days_df, CHECKIN_KEY).selectExpr(
        *CHECKIN_KEY, "withChildren", *scale_counts("weight")
    )


def count_warm_day_stays(
    bookings: DataFrame,
    log: DataFrame,
    years: Sequence[int] | None = None,
    compacted: bool = True,
) -> DataFrame:
    """Return daily counts of the bookings that check in on a warm day, which are the ones included in a profile."""
    return join_warm_days(
        count_daily_stays(prepare_stays(bookings, years)),
        warm_days(log, years, compacted),
    )


def add_up(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the stay type counts, grouped by the given columns or expressions."""
    return counts.groupBy(*exprs(*keys)).agg(*exprs(*sum_counts()))


def with_most_popular_stay_type(counts: DataFrame) -> DataFrame:
    """Add the most popular stay type of each row."""
    return counts.selectExpr("*", f"{most_popular_label()} AS {MOST_POPULAR_COLUMN}")


def to_profile(counts: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Aggregate counts to one row per key, using the published profile schema."""
    return add_up(counts, *keys).selectExpr(
        *keys, *cast_counts_to_int(), f"{most_popular_label()} AS {MOST_POPULAR_COLUMN}"
    )


def build_warm_day_profile(
    bookings: DataFrame, warm_days_df: DataFrame, year: int
) -> DataFrame:
    """Build the profile of a year's check-ins on the given ``warm_days``."""
    return to_profile(
        join_warm_days(count_daily_stays(prepare_stays(bookings, [year])), warm_days_df)
    )


def build_stay_profile(
    bookings: DataFrame, log: DataFrame, year: int, compacted: bool = True
) -> DataFrame:
    """Count a year's warm-day check-ins by stay type per hotel and children flag, and add the most popular type."""
    return build_warm_day_profile(bookings, warm_days(log, [year], compacted), year)


def with_batch_timestamp(profile: DataFrame) -> DataFrame:
    """Add the processing time as ``batch_timestamp``, directly after the grouping columns."""
    other_columns = [name for name in profile.columns if name not in GROUP]
    return profile.selectExpr(
        *GROUP, "current_timestamp() AS batch_timestamp", *other_columns
    )
