"""Intermediate stages that read and prepare the bookings and weather for a profile job."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions.stays import LONG
from staymix.functions.weather import is_warm
from staymix.operators.bookings import classify
from staymix.operators.latest import latest_per_key
from staymix.operators.weather import decode, parse_payloads, with_temperature
from staymix.schemas import STAY_FIELDS
from staymix.sources.bookings import read_bookings
from staymix.sources.tables import export_bookings_to_avro, read_table

_CLASSIFICATION_COLUMNS = ["id", "delivery_no", "durationOfStay", "stay_type"]


def avro_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four declared fields of every booking from Avro files with a wider schema."""
    return read_bookings(
        spark, export_bookings_to_avro(spark, data_dir, ["id", *STAY_FIELDS])
    )


def latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bookings by ID, keeping the latest delivery."""
    bookings = read_table(spark, data_dir, "bookings").select(
        "id", "delivery_no", *STAY_FIELDS
    )
    return latest_per_key(bookings, ["id"], ["delivery_no"])


def stay_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of nights and stay type of every booking row."""
    return classify(read_table(spark, data_dir, "bookings")).select(
        *_CLASSIFICATION_COLUMNS
    )


def stay_classify_zero_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every booking row using the legacy streaming rule, which treats zero-night stays as long."""
    return classify(read_table(spark, data_dir, "bookings"), zero_nights=LONG).select(
        *_CLASSIFICATION_COLUMNS
    )


def log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every weather record's key and value to strings."""
    return decode(read_table(spark, data_dir, "weather_log"))


def weather_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every weather record into its key and six payload fields."""
    return parse_payloads(log_decode(spark, data_dir).select("key", "value"))


def weather_warm_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and temperature of every weather record above zero degrees, including superseded records."""
    return with_temperature(log_decode(spark, data_dir).select("key", "value")).filter(
        is_warm()
    )
