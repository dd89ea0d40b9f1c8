"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards. Adding a shard moves a proportional fraction of rows
into the new shard and never moves rows between existing shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from staymix.functions import PRECEDING_ROWS_FRAME
from staymix.llm.tables import read_corpus
from staymix.sources.parquet import write_table

# Multiplier of the linear congruential generator specified by the algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)
# Rows are numbered in roughly this many blocks across all shards, so no task has to sort an entire shard.
_BLOCKS = 2**16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each unsigned 64-bit key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        targets = np.floor(
            (shard_ids[active_indices] + 1.0)
            * (2.0**31 / ((keys >> np.uint64(33)) + 1.0))
        )
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Map a key of any type to a shard id from 0 to ``num_shards - 1``. Null is hashed like any other key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return compute_shard_ids(xxhash64(key))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based row index within each shard.

    Slots are ordered by a hash of the key and ``tiebreak`` columns, giving the same pseudorandom order in every run.
    Rows with duplicate or null keys share a shard but get distinct slots; if keys are skewed, pass ``tiebreak`` columns
    to spread those rows across tasks. Other columns don't affect the assignment, and empty input yields empty output.
    The input is evaluated twice.
    """
    data_columns = [
        df[f"`{name}`"] for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    sort_key = xxhash64(lit("slot"), key, *tiebreak)
    sharded_df = df.select(
        struct(*data_columns).alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        pmod(sort_key, lit(max(_BLOCKS // num_shards, 1))).alias("block"),
        sort_key.alias("order"),
    )
    offset_expr = f"coalesce(sum(count) OVER (PARTITION BY shard ORDER BY block {PRECEDING_ROWS_FRAME}), 0) AS first_slot"
    offsets_df = (
        sharded_df.groupBy("shard", "block")
        .count()
        .selectExpr("shard AS its_shard", "block AS its_block", offset_expr)
    )
    index_in_block = (
        row_number().over(Window.partitionBy("shard", "block").orderBy("order")) - 1
    )
    # A null-safe comparison keeps Spark from evaluating the hash a second time for a null check.
    join_condition = expr("shard <=> its_shard AND block <=> its_block")
    numbered_df = sharded_df.withColumn("place", index_in_block).join(
        broadcast(offsets_df), join_condition
    )
    return numbered_df.selectExpr("row.*", "shard", "first_slot + place AS slot")


def write_shards(sharded_df: DataFrame, output_path: str) -> DataFrame:
    """Write the result of ``assign_shards`` to ``<output_path>/shard=<n>``, with each file sorted by slot."""
    return write_table(
        sharded_df.sortWithinPartitions("shard", "slot"), output_path, "shard"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after a ninth is added."""
    metadata_df = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(metadata_df, 8).withColumn(
        "grown_shard", shard_for_key("doc_id", 9)
    )
