"""Running sums, minima and maxima over ordered groups of any size.

A window function sorts a whole group in one task. To avoid that, large groups are range-partitioned into blocks. One
window runs within each block, a second runs over one summary row per block, and the two results are combined.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from staymix.functions import PRECEDING_ROWS_FRAME, exprs, named_exprs
from staymix.operators.skew import HotKeys
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import materialize

# The block ID column, ascending within each group, and its sentinel value for groups that aren't split.
BLOCK = "_block"
UNSPLIT_BLOCK_ID = -(2**63)

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """The ``sum``, ``min`` or ``max`` of a value over a window frame in a row's group. Null if the frame is empty."""

    function: str
    value: str
    direction: str | None

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the aggregate as a SQL window expression."""
        window = f"PARTITION BY {', '.join(keys)}"
        if self.direction:
            ordering = ", ".join(f"{column} {self.direction}" for column in order)
            window += f" ORDER BY {ordering} {PRECEDING_ROWS_FRAME}"
        return f"{self.function}({self.value}) OVER ({window})"

    def combine(self, within_block: str, across_blocks: str) -> str:
        """Merge the two partial results. For a whole-group aggregate, ``across_blocks`` includes the current block."""
        if not self.direction:
            return f"coalesce({across_blocks}, {within_block})"
        return _MERGE_TEMPLATES[self.function].format(within_block, across_blocks)


def before(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over the rows preceding the current row."""
    return RunningAggregate(function, value, "ASC")


def after(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over the rows following the current row."""
    return RunningAggregate(function, value, "DESC")


def overall(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over the current row's entire group."""
    return RunningAggregate(function, value, None)


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], hot_keys: HotKeys | None
) -> DataFrame:
    """If there are hot keys, range-partition their groups into blocks of similar size and add the ``BLOCK`` column.

    Range boundaries are non-deterministic across evaluations, so the repartitioned rows are materialized.
    """
    if hot_keys is None:
        return df
    partitioned = df.filter(hot_keys.condition).repartitionByRange(
        2 * get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    hot_blocks = materialize(
        partitioned.selectExpr("*", f"bigint(spark_partition_id()) AS {BLOCK}"),
        "blocks",
    )
    return (
        df.filter(f"NOT {hot_keys.condition}")
        .selectExpr("*", f"{UNSPLIT_BLOCK_ID} AS {BLOCK}")
        .union(hot_blocks)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add the aggregates as columns, computing them per block if there is a ``BLOCK`` column. Keys must not be null."""
    if BLOCK not in df.columns:
        return df.withColumns(
            named_exprs(
                **{name: agg.over(keys, order) for name, agg in aggregates.items()}
            )
        )
    block_keys = [*keys, BLOCK]
    within_block = {}
    summary_exprs = []
    across_blocks = []
    combined = {}
    for name, agg in aggregates.items():
        within_block[name] = agg.over(block_keys, order)
        summary_exprs.append(f"{agg.function}({agg.value}) AS {name}")
        across_blocks.append(
            f"{replace(agg, value=name).over(keys, [BLOCK])} AS _blocks_{name}"
        )
        combined[name] = agg.combine(name, f"_blocks_{name}")
    summaries = (
        df.filter(f"{BLOCK} != {UNSPLIT_BLOCK_ID}")
        .groupBy(*block_keys)
        .agg(*exprs(*summary_exprs))
    )
    joined = df.withColumns(named_exprs(**within_block)).join(
        summaries.selectExpr(*block_keys, *across_blocks), block_keys, "left"
    )
    return joined.withColumns(named_exprs(**combined)).drop(
        *(f"_blocks_{name}" for name in aggregates)
    )
