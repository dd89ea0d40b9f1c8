"""Input tables. Each is stored in the data folder as ``<name>.parquet``, either a file or a folder of files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix import schemas
from staymix.functions.stays import COUNT_COLUMNS, MOST_POPULAR_COLUMN
from staymix.sources.bookings import AVRO_FORMAT
from staymix.sources.scratch import create_scratch_folder

TABLE_SCHEMAS = {
    "bookings": schemas.BOOKINGS_SCHEMA,
    "weather_log": schemas.LOG_SCHEMA,
    "weather_revisions": schemas.LOG_SCHEMA,
    "profile_baseline": f"hotel_id BIGINT, with_children BOOLEAN, {schemas.PROFILE_METRICS_DDL}",
    "hotels": schemas.HOTELS_SCHEMA,
    "hotel_notices": schemas.NOTICES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of several tables in a data folder."""
    return [table_path(data_dir, table_name) for table_name in table_names]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from a data folder."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def export_bookings_to_avro(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> str:
    """Export a data folder's bookings to a scratch folder as Avro, the format in which they are delivered."""
    folder = create_scratch_folder(spark, "avro")
    read_table(spark, data_dir, "bookings").select(*fields).write.save(
        folder, AVRO_FORMAT, "append"
    )
    return folder


def read_hotels(spark: SparkSession, path: str) -> DataFrame:
    """Read the hotel dimension table."""
    return spark.read.schema(schemas.HOTELS_SCHEMA).parquet(path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored profile. The children flag is ``withChildren`` in job outputs and ``with_children`` in baselines."""
    profile_df = spark.read.schema(
        f"{schemas.PROFILE_SCHEMA}, with_children BOOLEAN"
    ).parquet(path)
    return profile_df.selectExpr(
        "hotel_id",
        "coalesce(withChildren, with_children) AS withChildren",
        *COUNT_COLUMNS,
        MOST_POPULAR_COLUMN,
    )
