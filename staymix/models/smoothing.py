"""Smooth the stay shares of groups with few bookings by shrinking them towards a prior fitted to all groups."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staymix.functions.stays import COUNT_COLUMNS, STAY_TYPES, total
from staymix.operators.profiles import add_up, count_warm_day_stays
from staymix.schemas import BASELINE_YEAR, GROUP
from staymix.sources.scratch import materialize
from staymix.sources.tables import read_tables


def fit_prior(
    groups: DataFrame,
    count_columns: Sequence[str] = COUNT_COLUMNS,
    iterations: int = 25,
) -> list[float]:
    """Fit the weights of a Dirichlet prior over ``count_columns`` using Minka's leave-one-out fixed-point iteration.

    The update only needs the number of groups with each count. With N bookings, a column has fewer than sqrt(2N)
    distinct values, so one aggregation reduces any number of groups to a histogram small enough for the driver.
    """
    exploded = groups.selectExpr(
        f"posexplode(array({', '.join(count_columns)}, {' + '.join(count_columns)})) AS (slot, n)"
    )
    histogram = (
        exploded.filter("n > 0").groupBy("slot", "n").count().toArrow().sort_by("n")
    )
    column_index, n, frequency = (column.to_numpy() for column in histogram.columns)
    weights = np.ones(len(count_columns))
    for _ in range(iterations if len(histogram) else 0):
        prior = np.append(weights, weights.sum())
        sums = np.bincount(column_index, frequency * n / (n - 1 + prior[column_index]))
        weights *= sums[:-1] / sums[-1]
    return weights.tolist()


def smoothed_shares(prior: list[float]) -> list[str]:
    """Return SQL expressions for the five stay shares, with the prior weights added as pseudo-counts."""
    return [
        f"({column} + {weight!r}D) / ({total()} + {sum(prior)!r}D)"
        for column, weight in zip(COUNT_COLUMNS, prior)
    ]


def smooth_profile(
    bookings: DataFrame, weather_log: DataFrame, year: int = BASELINE_YEAR
) -> DataFrame:
    """Return each group's warm-day booking count and its smoothed share of each stay type."""
    counts = materialize(
        add_up(count_warm_day_stays(bookings, weather_log, [year]), *GROUP),
        "group-counts",
    )
    shares = (
        f"{share} AS {stay_type.name}_share"
        for stay_type, share in zip(STAY_TYPES, smoothed_shares(fit_prior(counts)))
    )
    return counts.selectExpr(*GROUP, f"{total()} AS booking_cnt", *shares)


def profile_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed stay shares for 2016."""
    return smooth_profile(*read_tables(spark, data_dir, "bookings", "weather_log"))
