"""Helpers for joining a micro-batch of stays to the static warm-day snapshot."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staymix.functions.dates import parse_date
from staymix.operators.tallies import preaggregate_stays, weigh_lots
from staymix.session import fits_broadcast
from staymix.sources.scratch import cached

# Partition column of the warm-day snapshot, and the expression that derives it from the check-in date.
MONTH_COLUMN = "checkin_month"
CHECKIN_MONTH_EXPR = f"trunc({parse_date('srch_ci')}, 'month') AS {MONTH_COLUMN}"


def filter_snapshot_by_year(warm: DataFrame, year: int) -> DataFrame:
    """Filter the warm-day snapshot to one year's partitions."""
    return warm.filter(f"year({MONTH_COLUMN}) = {year}")


@contextmanager
def with_their_weather(
    rows: DataFrame, warm: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``rows`` and the snapshot pruned to their check-in months. Skip pruning if Spark will broadcast it."""
    if fits_broadcast(warm):
        yield rows, warm
        return
    with cached(rows):
        months = [
            month
            for (month,) in rows.selectExpr(CHECKIN_MONTH_EXPR).distinct().collect()
        ]
        yield rows, warm.filter(col(MONTH_COLUMN).isin(months))


@contextmanager
def batch_warm_lots(
    stays: DataFrame, warm: DataFrame, *columns: str
) -> Iterator[DataFrame]:
    """Yield the micro-batch equivalent of ``preaggregate_warm_stays``. Run actions on it inside the ``with`` block."""
    with with_their_weather(preaggregate_stays(stays, *columns), warm) as (
        preaggregated,
        warm_days,
    ):
        yield weigh_lots(preaggregated, warm_days.drop(MONTH_COLUMN))
