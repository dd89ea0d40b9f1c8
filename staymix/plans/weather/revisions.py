"""Upsert revised readings into the weather table, without letting a stale revision overwrite a newer record."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.dates import parse_epoch_day
from staymix.functions.weather import date_text_from_key
from staymix.operators.weather import compact
from staymix.sources.keyed_table import VERSION_COLUMN, KeyedTable
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import table_path


def open_revised_weather_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the weather table, which is range-partitioned by day. Null values are retained as tombstones."""
    schema = "key STRING, value STRING, timestamp TIMESTAMP, action STRING"
    return KeyedTable(
        spark,
        path,
        schema,
        ["key"],
        position=parse_epoch_day(date_text_from_key("key")),
    )


def store_weather(spark: SparkSession, weather: str, table: str) -> DataFrame:
    """Initialize the weather table from the latest log record for each key. An existing table is left unchanged."""
    require_no_overlap(spark, table, weather)
    weather_table = open_revised_weather_table(spark, table)
    if not weather_table.exists:
        weather_table.upsert(
            _newest(read_log(spark, weather)).selectExpr("*", "'kept' AS action")
        )
    return weather_table.read()


def merge_revisions(spark: SparkSession, revisions: str, table: str) -> DataFrame:
    """Merge a revision log into the weather table. A revision is applied unless its timestamp is strictly older.

    Returns the full table with this merge's action for each key: 'kept', 'inserted', 'updated' or 'stale'.
    """
    require_no_overlap(spark, table, revisions)
    weather_table = open_revised_weather_table(spark, table)
    weather_table.merge(
        materialize(_newest(read_log(spark, revisions)), "revisions"),
        _resolve_revisions,
    )
    action_expr = (
        f"IF({VERSION_COLUMN} = {weather_table.version}, action, 'kept') AS action"
    )
    return weather_table.read(with_version=True).selectExpr(
        "key", "value", "timestamp", action_expr
    )


def weather_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compacted weather log with its revisions merged in."""
    table = create_scratch_folder(spark, "revised-weather")
    store_weather(spark, table_path(data_dir, "weather_log"), table)
    return merge_revisions(spark, table_path(data_dir, "weather_revisions"), table)


def _newest(log_df: DataFrame) -> DataFrame:
    return compact(log_df.filter("key IS NOT NULL")).select("key", "value", "timestamp")


def _resolve_revisions(contenders: DataFrame) -> DataFrame:
    """Choose between each key's revision, identified by a null action, and its existing record, if any."""
    latest_expr = "max(struct(timestamp, action IS NULL AS revised, value)) AS winner"
    resolved_df = contenders.groupBy("key").agg(
        *exprs(latest_expr, "count(action) > 0 AS was_stored")
    )
    action_expr = "CASE WHEN NOT was_stored THEN 'inserted' WHEN winner.revised THEN 'updated' ELSE 'stale' END AS action"
    return resolved_df.selectExpr(
        "key", "winner.value", "winner.timestamp", action_expr
    )
