"""Booking readers. Paths ending in ``.parquet`` are read as Parquet tables, and all others as folders of Avro files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from staymix.schemas import BOOKING_FIELD_TYPES, STAY_FIELDS, to_ddl

# Spark ships this class, but registers its short name only when the separate Avro package is installed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _infer_format(path: str) -> str:
    return "parquet" if path.rstrip("/").endswith(".parquet") else AVRO_FORMAT


def read_bookings(
    spark: SparkSession, path: str, fields: Iterable[str] = STAY_FIELDS
) -> DataFrame:
    """Read the requested booking fields. Other fields in the files are skipped, and missing ones are null."""
    return (
        spark.read.format(_infer_format(path))
        .schema(to_ddl(BOOKING_FIELD_TYPES, fields))
        .load(path)
    )


def stream_bookings(
    spark: SparkSession,
    path: str,
    fields: Iterable[str] = STAY_FIELDS,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a folder's existing files, oldest first, and then new ones, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.format(_infer_format(path)).schema(
        to_ddl(BOOKING_FIELD_TYPES, fields)
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).load(path)
