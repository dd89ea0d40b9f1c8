"""Build a typed table of current daily weather."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions.weather import is_warm
from staymix.operators.weather import compact, parse_payloads
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import write_table
from staymix.sources.scratch import create_scratch_folder
from staymix.sources.tables import table_path


def get_current_weather(log_df: DataFrame) -> DataFrame:
    """Parse each non-deleted key's latest payload and add ``is_warm``. Payloads aren't validated against keys."""
    current_df = (
        compact(log_df.filter("key IS NOT NULL"))
        .filter("value IS NOT NULL")
        .select("key", "value")
    )
    return parse_payloads(current_df).selectExpr("*", f"{is_warm()} AS is_warm")


def build_weather_table(spark: SparkSession, weather: str, output: str) -> DataFrame:
    """Write the current state of a weather log as a typed Parquet table."""
    require_no_overlap(spark, output, weather)
    return write_table(get_current_weather(read_log(spark, weather)), output)


def weather_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the typed table of current weather."""
    return build_weather_table(
        spark,
        table_path(data_dir, "weather_log"),
        create_scratch_folder(spark, "weather"),
    )
