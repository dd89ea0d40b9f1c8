"""Data locations. A location is a path, or a Kafka topic URI of the form ``kafka://host:port[,host:port]/topic``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from staymix.sources import files

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class Topic:
    """A Kafka topic and its comma-separated bootstrap servers."""

    servers: str
    name: str


def parse_topic(location: str) -> Topic | None:
    """Parse a location as a Kafka topic, or return ``None`` if it is a path."""
    if not location.startswith(_KAFKA_SCHEME):
        return None
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {location}")
    return Topic(servers, name)


def require_no_overlap(spark: SparkSession, output: str, *other_locations: str) -> None:
    """Raise ``ValueError`` if the output equals, contains or is inside another job location. Call before writing."""
    for location in other_locations:
        if _locations_overlap(spark, output, location):
            raise ValueError(f"the output {output} must lie apart from {location}")


def _locations_overlap(spark: SparkSession, first: str, second: str) -> bool:
    first_topic = parse_topic(first)
    second_topic = parse_topic(second)
    if first_topic and second_topic:
        return first_topic.name == second_topic.name and not set(
            first_topic.servers.split(",")
        ).isdisjoint(second_topic.servers.split(","))
    return not first_topic and not second_topic and files.overlap(spark, first, second)
