"""Shared setup for streaming jobs: checkpoints, triggers, rate limits and input snapshots that survive restarts."""

import json
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staymix.operators.weather import warm_days
from staymix.session import configured
from staymix.sources import files
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import read_output, write_batch, write_table
from staymix.sources.scratch import scratch_scope
from staymix.sources.tables import read_profile
from staymix.streaming.lots import CHECKIN_MONTH_EXPR, MONTH_COLUMN

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and execution settings for a streaming job.

    With ``drain``, the job stops after processing the input available at startup. Otherwise it runs until stopped.
    ``max_files`` limits the files per micro-batch. ``partitions`` overrides the session's shuffle partitions; for
    stateful queries, Spark keeps the value from the first run.
    """

    checkpoint: str
    drain: bool = False
    max_files: int | None = None
    partitions: int | None = None

    @property
    def progress(self) -> str:
        """The checkpoint subdirectory managed by Spark."""
        return f"{self.checkpoint}/progress"

    def claim(
        self,
        spark: SparkSession,
        outputs: Sequence[str],
        inputs: Sequence[str],
        **job_params: int,
    ) -> None:
        """Record the job's outputs and parameters in the checkpoint on the first run, and validate them on restart.

        Outputs must not overlap the job's other paths and must be empty on the first run. A new checkpoint restarts
        batch IDs at 0, which would collide with existing output.
        """
        require_no_overlap(spark, self.checkpoint, *inputs)
        for index, output in enumerate(outputs):
            require_no_overlap(
                spark, output, self.checkpoint, *inputs, *outputs[:index]
            )
        metadata_path = f"{self.checkpoint}/job.json"
        metadata = {"outputs": [output.rstrip("/") for output in outputs], **job_params}
        if not files.exists(spark, metadata_path):
            if nonempty_outputs := [
                output for output in outputs if files.list_folder(spark, output)
            ]:
                raise ValueError(
                    f"{nonempty_outputs[0]} isn't empty, but {self.checkpoint} holds no progress to resume"
                )
            files.publish_text(spark, metadata_path, json.dumps(metadata))
        elif (
            stored_metadata := json.loads(files.read_text(spark, metadata_path))
        ) != metadata:
            raise ValueError(
                f"{self.checkpoint} was started with {stored_metadata} and can't resume with {metadata}"
            )

    def once(self, spark: SparkSession, name: str, step: Callable[[], None]) -> None:
        """Run ``step`` unless a previous run completed it. An interrupted step is retried."""
        if not files.exists(spark, marker_path := f"{self.checkpoint}/steps/{name}"):
            step()
            files.publish_text(spark, marker_path, "")

    def frozen(
        self,
        spark: SparkSession,
        name: str,
        build: Callable[[], DataFrame],
        *partition_by: str,
    ) -> DataFrame:
        """Return a snapshot of a static input, built on the first run and stored with the checkpoint.

        A cache would be recomputed after an executor loss or a restart, by which time the source may have changed.
        """
        path = f"{self.checkpoint}/frozen/{name}"
        if not files.exists(spark, f"{path}.schema"):
            snapshot = write_table(build(), path, *partition_by)
            files.publish_text(spark, f"{path}.schema", snapshot.schema.json())
            return snapshot
        return read_output(
            spark,
            path,
            StructType.fromJson(json.loads(files.read_text(spark, f"{path}.schema"))),
        )

    def warm_days(
        self,
        spark: SparkSession,
        weather_path: str,
        years: Sequence[int],
        compacted: bool = True,
    ) -> DataFrame:
        """Return a snapshot of the warm days in ``years``, partitioned by month."""

        def build_snapshot() -> DataFrame:
            days = warm_days(
                read_log(spark, weather_path), years, compacted
            ).selectExpr("*", CHECKIN_MONTH_EXPR)
            return days.hint("rebalance", MONTH_COLUMN)

        return self.frozen(spark, "warm_days", build_snapshot, MONTH_COLUMN)

    def baseline(self, spark: SparkSession, path: str) -> DataFrame:
        """Return a snapshot of the profile stored at ``path``."""
        return self.frozen(spark, "baseline", lambda: read_profile(spark, path))

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        every_ms: int = 0,
    ) -> StreamingQuery:
        """Start or resume a query that calls ``process_batch`` with each micro-batch's new or changed rows and its ID.

        Scratch tables are deleted after each micro-batch. ``every_ms`` is the trigger interval, ignored with ``drain``.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        writer = stream.writeStream.option(
            "checkpointLocation", self.progress
        ).outputMode("update")
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": f"{every_ms} milliseconds"}
        )
        conf_overrides = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with configured(stream.sparkSession, conf_overrides):
            return (
                writer.foreachBatch(process_in_scratch_scope).trigger(**trigger).start()
            )

    def write_batches(self, stream: DataFrame, output: str) -> StreamingQuery:
        """Start or resume a query that writes each micro-batch's new or changed rows to ``<output>/batch_id=<n>``."""
        return self.each_batch(
            stream, lambda batch_df, batch_id: write_batch(batch_df, batch_id, output)
        )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in the ``with`` block, for state that grows with the input."""
    return configured(spark, _ROCKSDB_CONF)
