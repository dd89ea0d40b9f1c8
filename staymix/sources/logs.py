"""Keyed logs: Kafka topics, or Parquet folders of their records. Both are read with ``schemas.LOG_SCHEMA``.

Topics require Spark's Kafka connector, ``spark-sql-kafka-0-10``, on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession

from staymix.schemas import LOG_SCHEMA
from staymix.sources.locations import Topic, parse_topic
from staymix.sources.parquet import write_table

CONNECTOR = "kafka"


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read a log as a batch, from its earliest record to its latest."""
    if topic := parse_topic(location):
        return _from_kafka(
            spark.read.format(CONNECTOR).options(**_consumer_options(topic)).load()
        )
    return spark.read.schema(LOG_SCHEMA).parquet(location)


def stream_log(
    spark: SparkSession, location: str, max_files: int | None = None
) -> DataFrame:
    """Stream a log from its earliest record. For a folder, ``max_files`` limits the files per micro-batch."""
    if topic := parse_topic(location):
        return _from_kafka(
            spark.readStream.format(CONNECTOR)
            .options(**_consumer_options(topic))
            .load()
        )
    reader = spark.readStream.schema(LOG_SCHEMA)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(location)


def publish_log(records: DataFrame, location: str) -> None:
    """Publish keys and values by appending to a topic or overwriting a folder."""
    encoded_df = records.selectExpr("binary(key) AS key", "binary(value) AS value")
    if topic := parse_topic(location):
        encoded_df.write.format(CONNECTOR).mode("append").options(
            **_producer_options(topic)
        ).save()
    else:
        write_table(encoded_df, location)


def _consumer_options(topic: Topic) -> dict[str, str]:
    """Return the Kafka connector options for reading a topic from its earliest offsets."""
    return {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.name,
        "startingOffsets": "earliest",
    }


def _producer_options(topic: Topic) -> dict[str, str]:
    """Return the Kafka connector options for writing to a topic."""
    return {"kafka.bootstrap.servers": topic.servers, "topic": topic.name}


def _from_kafka(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``LOG_SCHEMA``."""
    return records.selectExpr(
        "key",
        "value",
        "timestamp",
        "bigint(partition) AS log_partition",
        "offset AS log_offset",
    )
