"""Data skew handling: hot key detection, partition sizing and salted joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from staymix.session import fits_broadcast, get_shuffle_partitions, stored_bytes

# Session config key and default for the minimum row count of a hot key.
HOT_KEY_ROWS_CONF = "spark.staymix.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Session config key and default for the on-disk input bytes that one task sorts or groups. Rows are 10-20 times larger
# in memory than in a compressed file.
TASK_BYTES_CONF = "spark.staymix.taskBytes"
_DEFAULT_TASK_BYTES = 8 * 2**20

# Expected number of sampled rows for the smallest hot key. This determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 500

# Use more shards than a hot key's size requires, because hash partitioning can assign several to the same task.
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """A SQL ``condition`` matching hot key rows, and the number of ``shards`` needed to balance the largest key."""

    condition: str
    shards: int


def estimate_task_count(*inputs: DataFrame) -> int | None:
    """Return the task count needed to meet the target input size per task, or None if one task per core is enough."""
    spark = inputs[0].sparkSession
    tasks = math.ceil(
        sum(map(stored_bytes, inputs))
        / int(spark.conf.get(TASK_BYTES_CONF, str(_DEFAULT_TASK_BYTES)))
    )
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def spread(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by key for a high-cardinality aggregation, scaling the partition count with the input size.

    By default, Spark sorts or hashes each whole input split for partial aggregation, which barely reduces such data.
    It does reduce hot keys, so skewed input is returned unchanged. If given, ``like`` is used as a cheaper source of
    the same keys for hot key detection.
    """
    tasks = estimate_task_count(df)
    if tasks is None or find_hot_keys(df if like is None else like, keys, tasks):
        return df
    return df.repartition(tasks, *keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> HotKeys | None:
    """Return the keys with more rows than the average shuffle task, or None. There are fewer such keys than tasks.

    Key sizes are estimated from a sample. The estimate only affects partitioning, never results.
    """
    spark = df.sparkSession
    tasks = tasks or get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts = (
        df.selectExpr(f"{key_hash} AS key_hash")
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(
        key_counts.filter(f"count >= {min_rows * fraction}")
        .orderBy(desc("count"))
        .take(tasks + 1)
    )
    samples_per_task = top_counts.pop(None, 0) / tasks
    hot_counts = {
        hash_value: count
        for hash_value, count in top_counts.items()
        if count > samples_per_task
    }
    if not hot_counts:
        return None
    shards = _SHARDS_PER_TASK * math.ceil(max(hot_counts.values()) / samples_per_task)
    return HotKeys(
        f"{key_hash} IN ({', '.join(f'{hash_value}L' for hash_value in hot_counts)})",
        shards,
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts that can't be pre-aggregated to a lookup table with few rows per key, salting any hot keys.

    Hot key detection is skipped if Spark will broadcast the lookup table, because the facts aren't shuffled.
    """
    return salted_join(
        facts,
        lookup,
        keys,
        None if fits_broadcast(lookup) else find_hot_keys(facts, keys),
        how,
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Join facts to a lookup table, salting ``hot_keys``. Only the lookup rows of those keys are replicated.

    Salts are assigned round-robin, so even exact duplicates are spread across shards. Hot rows are first sorted by a
    content hash, which keeps the assignment deterministic on task retry regardless of input order. ``tasks`` sets the
    number of join partitions; if omitted, Spark chooses it.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if hot_keys is None:
        return join(facts, lookup, list(keys))
    fact_salt = f"IF({hot_keys.condition}, pmod(monotonically_increasing_id() + spark_partition_id(), {hot_keys.shards}), 0)"
    lookup_salts = (
        f"explode(sequence(0L, IF({hot_keys.condition}, {hot_keys.shards - 1}, 0)))"
    )
    salted_lookup = lookup.selectExpr("*", f"{lookup_salts} AS _salt")
    sorted_facts = facts.sortWithinPartitions(
        expr(f"IF({hot_keys.condition}, xxhash64({', '.join(facts.columns)}), NULL)")
    )
    return join(
        sorted_facts.selectExpr("*", f"{fact_salt} AS _salt"),
        salted_lookup,
        [*keys, "_salt"],
    ).drop("_salt")
