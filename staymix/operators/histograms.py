"""Exact percentiles of integers in a small range, computed from a histogram to avoid sorting the raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_cumulative_frequency(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the cumulative and total ``frequency`` that ``percentile`` needs. Expects one row per group and value."""
    window = f"PARTITION BY {', '.join(keys)}"
    return histogram.selectExpr(
        "*",
        f"sum(frequency) OVER ({window} ORDER BY {value_column}) AS _so_far",
        f"sum(frequency) OVER ({window}) AS _all",
    )


def percentile(value_column: str, percent: int) -> str:
    """Return an aggregate expression for the smallest value whose cumulative share of the group reaches ``percent``."""
    return f"min(IF(_so_far * 100 >= _all * {percent}, {value_column}, NULL))"
