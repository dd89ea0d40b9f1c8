"""Tests for reading and writing topics, using a fake with the same options and columns as Spark's Kafka connector."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import datasource

from staymix.plans.weather.compaction import compact_log
from staymix.sources import logs
from staymix.sources.locations import parse_topic
from tests.builders import collect_sorted_rows

BOOTSTRAP_SERVERS = "one:9092,two:9092"
KAFKA_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


@pytest.fixture
def sent(spark, tmp_path, monkeypatch) -> Path:
    """Serve three test records from a fake ``weather`` topic and return the file that captures produced records."""
    sent_path = tmp_path / "sent.jsonl"

    class FakeKafkaReader(datasource.DataSourceReader):
        def read(self, partition):
            for offset, (key, value) in enumerate(
                [(b"a", b"old"), (b"a", b"new"), (b"b", None)]
            ):
                yield key, value, "weather", 3, offset, datetime(
                    2016, 1, 1, tzinfo=UTC
                ), 0

    class FakeKafkaWriter(datasource.DataSourceWriter):
        def __init__(self, options):
            self.address = [options["kafka.bootstrap.servers"], options["topic"]]

        def write(self, iterator):
            with sent_path.open("a") as file:
                for row in iterator:
                    print(
                        json.dumps(
                            [
                                *self.address,
                                *(field and field.decode() for field in row),
                            ]
                        ),
                        file=file,
                    )
            return datasource.WriterCommitMessage()

    class FakeKafkaDataSource(datasource.DataSource):
        def schema(self):
            return KAFKA_SCHEMA

        def reader(self, schema):
            option_values = [
                self.options[name]
                for name in ("kafka.bootstrap.servers", "subscribe", "startingOffsets")
            ]
            if option_values != [BOOTSTRAP_SERVERS, "weather", "earliest"]:
                raise LookupError(option_values)
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(logs, "CONNECTOR", FakeKafkaDataSource.name())
    return sent_path


def test_topic_is_read_with_same_schema_as_log_folder(spark, sent, tmp_path):
    topic_url = f"kafka://{BOOTSTRAP_SERVERS}/weather"
    records_df = logs.read_log(spark, topic_url)
    assert (
        records_df.dtypes
        == logs.stream_log(spark, topic_url).dtypes
        == logs.read_log(spark, str(tmp_path)).dtypes
    )
    assert collect_sorted_rows(records_df, "log_partition", "log_offset") == [
        (3, 0),
        (3, 1),
        (3, 2),
    ]


def test_compaction_writes_latest_value_per_key_to_output_topic(spark, sent):
    compact_log(
        spark,
        f"kafka://{BOOTSTRAP_SERVERS}/weather",
        f"kafka://{BOOTSTRAP_SERVERS}/compacted",
    )
    records = sorted(map(json.loads, sent.read_text().splitlines()))
    assert records == [
        [BOOTSTRAP_SERVERS, "compacted", "a", "new"],
        [BOOTSTRAP_SERVERS, "compacted", "b", None],
    ]


def test_parse_topic_requires_kafka_scheme_and_topic_name():
    assert parse_topic("hdfs://cluster/weather") is None
    with pytest.raises(ValueError):
        parse_topic("kafka://one:9092")
