"""Compact a keyed log to the latest record per key."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions.dates import parse_timestamp
from staymix.operators.latest import latest_per_key
from staymix.operators.weather import compact
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import publish_log, read_log
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import read_table, table_path


def compact_log(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Publish the key and value of the latest record per key to another topic or folder.

    Publishing to the source is rejected because it would append duplicates. The source is read once, so the returned
    rows match those published even if new records have arrived since.
    """
    require_no_overlap(spark, destination, source)
    latest_records = materialize(
        compact(read_log(spark, source)).select("key", "value", "timestamp"),
        "newest-records",
    )
    publish_log(latest_records, destination)
    return latest_records


def compact_export(records: DataFrame) -> DataFrame:
    """Return the latest record per key from a log exported with string timestamps and no offsets."""
    typed_records = records.selectExpr(
        "string(key) AS key",
        "string(value) AS value",
        f"{parse_timestamp('timestamp')} AS timestamp",
    )
    return latest_per_key(typed_records, ["key"], ["timestamp"])


def weather_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the weather log to the latest record per key."""
    destination = create_scratch_folder(spark, "compaction")
    return compact_log(spark, table_path(data_dir, "weather_log"), destination)


def latest_notice_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's latest status notice."""
    return compact_export(read_table(spark, data_dir, "hotel_notices"))
