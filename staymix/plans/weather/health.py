"""Log health metrics: how many records compaction would remove, and how well ordered each partition is."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.operators.latest import latest_per_key
from staymix.operators.running import BLOCK, before, with_running_aggregates
from staymix.schemas import RECORD_ORDER
from staymix.sources.tables import read_table


def compute_partition_health(
    log: DataFrame, offsets_per_block: int = 2**16
) -> DataFrame:
    """Report each log partition's size, offset gaps, null keys, tombstones, and superseded and out-of-order records.

    A log has few partitions and each can be arbitrarily large, so they are scanned in blocks of consecutive offsets.
    """
    flagged_records = log.selectExpr(
        *RECORD_ORDER,
        "key IS NULL AS no_key",
        "value IS NULL AS no_value",
        f"log_offset DIV {offsets_per_block} AS {BLOCK}",
    )
    records = with_running_aggregates(
        flagged_records,
        ["log_partition"],
        ["log_offset"],
        newest_before=before("max", "timestamp"),
    )
    partition_stats = records.groupBy("log_partition").agg(
        *exprs(
            "count(*) AS record_cnt",
            "min(log_offset) AS first_offset",
            "max(log_offset) AS last_offset",
            "count_if(no_key) AS null_key_cnt",
            "count_if(no_value) AS tombstone_cnt",
            "count_if(timestamp < newest_before) AS out_of_order_cnt",
        )
    )
    latest_records = latest_per_key(
        log.select("key", *RECORD_ORDER), ["key"], RECORD_ORDER
    )
    retained_counts = latest_records.groupBy("log_partition").agg(
        *exprs("count(*) AS kept_cnt")
    )
    return partition_stats.join(retained_counts, "log_partition", "left").selectExpr(
        "log_partition",
        "record_cnt",
        "first_offset",
        "last_offset",
        "last_offset - first_offset - (record_cnt - 1) AS missing_offsets",
        "null_key_cnt",
        "tombstone_cnt",
        "record_cnt - coalesce(kept_cnt, 0) AS superseded_cnt",
        "out_of_order_cnt",
    )


def weather_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for each partition of the weather log."""
    return compute_partition_health(read_table(spark, data_dir, "weather_log"))
