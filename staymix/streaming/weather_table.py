"""Update the current weather table incrementally from the log, instead of recompacting the whole log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions.dates import parse_epoch_day
from staymix.functions.weather import date_text_from_key
from staymix.operators.weather import compact
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.logs import stream_log
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run, use_rocksdb_state_store

_SCHEMA = "key STRING, value STRING, timestamp TIMESTAMP, log_partition BIGINT, log_offset BIGINT"


def start_weather_table(
    spark: SparkSession, weather: str, table: str, run: Run
) -> StreamingQuery:
    """Apply each micro-batch's upserts and deletes to ``table``, keeping the latest record per key.

    Tombstones are retained in state so that an older, late-arriving record can't restore a deleted key. Each
    micro-batch reads and writes only the affected keys.
    """
    run.claim(spark, [table], [weather])
    weather_table = KeyedTable(
        spark,
        table,
        _SCHEMA,
        ["key"],
        position=parse_epoch_day(date_text_from_key("key")),
    )

    def process_batch(latest_records: DataFrame, batch_id: int) -> None:
        weather_table.upsert(latest_records, batch_id, delete_if="value IS NULL")

    with use_rocksdb_state_store(spark):
        return run.each_batch(
            compact(
                stream_log(spark, weather, run.max_files).filter("key IS NOT NULL")
            ),
            process_batch,
        )


def read_weather_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest record for each key, excluding deleted keys."""
    return KeyedTable(spark, table, _SCHEMA, ["key"]).read()


def stream_weather_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole weather log and return the compacted table."""
    replay = Replay(spark, data_dir)
    for weather_path in replay.log_waves():
        query = start_weather_table(spark, weather_path, replay.output, replay.run)
        query.awaitTermination()
    return read_weather_table(spark, replay.output)
