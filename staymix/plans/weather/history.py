"""Build the SCD Type 2 history that log compaction discards: each key's temperatures and their validity intervals."""

from pyspark.sql import DataFrame, SparkSession

from staymix.operators.running import (
    after,
    before,
    split_hot_groups,
    overall,
    with_running_aggregates,
)
from staymix.operators.skew import find_hot_keys
from staymix.operators.weather import decode, with_temperature
from staymix.schemas import RECORD_ORDER
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import write_table
from staymix.sources.scratch import create_scratch_folder
from staymix.sources.tables import table_path

_KEY = ["key"]
_ORDER = ", ".join(RECORD_ORDER)


def build_temperature_history(log_df: DataFrame) -> DataFrame:
    """Return one row per run of equal temperatures in a key's timestamped records, valid until the next run starts.

    A single key, such as a heartbeat, can dominate the log, so hot keys are split into blocks to limit skew.
    """
    timestamped_df = decode(log_df.filter("key IS NOT NULL AND timestamp IS NOT NULL"))
    records_df = with_running_aggregates(
        split_hot_groups(
            with_temperature(timestamped_df),
            _KEY,
            RECORD_ORDER,
            find_hot_keys(timestamped_df, _KEY),
        ),
        _KEY,
        RECORD_ORDER,
        previous=before("max", f"struct({_ORDER}, avg_tmpr_c)"),
        records_before=before("sum", "1"),
        all_records=overall("sum", "1"),
    )
    versions_df = with_running_aggregates(
        records_df.filter(
            "previous IS NULL OR NOT (previous.avg_tmpr_c <=> avg_tmpr_c)"
        ),
        _KEY,
        RECORD_ORDER,
        versions_before=before("sum", "1"),
        successor=after("min", "struct(records_before, timestamp)"),
    )
    return versions_df.selectExpr(
        "key",
        "int(coalesce(versions_before, 0) + 1) AS version_no",
        "avg_tmpr_c",
        "timestamp AS valid_from",
        "successor.timestamp AS valid_to",
        "coalesce(successor.records_before, all_records) - coalesce(records_before, 0) AS record_cnt",
    )


def build_weather_history(spark: SparkSession, weather: str, output: str) -> DataFrame:
    """Write the version history of a weather log."""
    require_no_overlap(spark, output, weather)
    return write_table(build_temperature_history(read_log(spark, weather)), output)


def weather_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature history of each weather key."""
    return build_weather_history(
        spark,
        table_path(data_dir, "weather_log"),
        create_scratch_folder(spark, "history"),
    )
