"""Idempotent Parquet outputs: rerunning a write doesn't duplicate rows."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr, lit
from pyspark.sql.types import StructType

from staymix.session import configured
from staymix.sources import files


def read_output(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a job's output with its columns in schema order. The result is empty if nothing has been written yet."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(struct_type).parquet(*paths).selectExpr(*struct_type.names)


def write_table(
    df: DataFrame, path: str, *partition_by: str, open_files: int = 0
) -> DataFrame:
    """Overwrite a table and read it back. Raises ``FileExistsError`` if the folder has unrelated content.

    A task sorts its rows by the partition columns first, unless it writes to at most ``open_files`` partitions.
    """
    allowed_prefixes = ("part-", "_", ".", *(f"{column}=" for column in partition_by))
    if unexpected_entries := [
        name
        for name in files.list_folder(df.sparkSession, path)
        if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is no part of an earlier output"
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    # Spark falls back to sorting as soon as it reaches the limit, so set the limit one higher.
    writer_conf = (
        {"spark.sql.maxConcurrentOutputFileWriters": str(open_files + 1)}
        if open_files
        else {}
    )
    with configured(df.sparkSession, writer_conf):
        writer.parquet(path, partitionBy=list(partition_by) or None)
    return read_output(df.sparkSession, path, df.schema)


def write_validation_results(
    df: DataFrame, path: str, invalid_condition: str, **count_conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write two tables in one pass: ``<path>/verdict=quarantined`` for ``faulty`` rows, and ``verdict=passed``.

    Returns the quarantine as stored, and how many rows met each of the ``counted`` conditions.
    """
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    # One concurrent writer per verdict partition lets tasks skip the sort.
    with configured(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        write_table(
            observed_df.selectExpr(
                "*", f"IF({invalid_condition}, 'quarantined', 'passed') AS verdict"
            ),
            path,
            "verdict",
        )
    return (
        read_output(df.sparkSession, f"{path}/verdict=quarantined", df.schema),
        observation.get,
    )


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def write_batch(df: DataFrame, batch_id: int, path: str, *partition_by: str) -> None:
    """Write a micro-batch to ``<path>/batch_id=<n>``, evaluating it once.

    An empty micro-batch creates no partition, and a replayed one overwrites its own rows.
    """
    overwrite_partitions(
        df.withColumn("batch_id", lit(batch_id)), path, "batch_id", *partition_by
    )
