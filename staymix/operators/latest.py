"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymix.functions import exprs


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order_by`` columns.

    Nulls rank oldest, and null keys form one group. The remaining columns break ties, so the result is deterministic
    across task retries. Partial aggregation means each task shuffles one row per key regardless of duplicates.
    """
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        *exprs(f"max(struct({', '.join([*order_by, *other_columns])})) AS _latest")
    )
    return latest.selectExpr(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )
