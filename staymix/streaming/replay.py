"""Replay archived tables through a streaming job, for backfills or testing.

Rows are copied unchanged into the job's source directories. They are staged in *waves*, consecutive ranges of the
column that defines arrival order, so the job can process all available data, stop and resume between waves.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from staymix.session import get_shuffle_partitions
from staymix.sources import files
from staymix.sources.bookings import AVRO_FORMAT
from staymix.sources.parquet import write_table
from staymix.sources.scratch import create_scratch_folder
from staymix.sources.tables import read_table, table_path, table_paths
from staymix.streaming.run import Run

# Session config key for the number of waves. The default simulates an initial backlog plus new data after a restart.
REPLAY_WAVES_CONF = "spark.staymix.replayWaves"
_DEFAULT_WAVES = 2

# Each wave is written as at least one file per core, unless the files would have fewer rows than this.
_MIN_ROWS_PER_FILE = 30_000
# Each state partition writes files in every micro-batch, so small inputs use fewer partitions than the session setting.
_INPUT_BYTES_PER_PARTITION = 16 * 2**20
# Maximum number of delivery partitions a task can write concurrently without sorting its bookings.
_MAX_OPEN_FILES = 16


class Replay:
    """Replays a data directory, with a scratch ``output`` path and a ``run`` config that drains all staged input."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._waves = int(spark.conf.get(REPLAY_WAVES_CONF, str(_DEFAULT_WAVES)))
        self._cores = spark.sparkContext.defaultParallelism
        self.work = create_scratch_folder(spark, "replay")
        self.output = f"{self.work}/output"
        self.weather = table_path(data_dir, "weather_log")
        self.baseline = table_path(data_dir, "profile_baseline")
        input_bytes = sum(
            files.get_size_bytes(spark, path)
            for path in table_paths(data_dir, "bookings", "weather_log")
        )
        num_partitions = min(
            get_shuffle_partitions(spark),
            max(self._cores, input_bytes // _INPUT_BYTES_PER_PARTITION),
        )
        self.run = Run(f"{self.work}/checkpoint", drain=True, partitions=num_partitions)

    def booking_waves(
        self, fields: Sequence[str], order_expr: str = "delivery_no"
    ) -> Iterator[str]:
        """Stage the bookings as Avro files, yielding the staging directory after each wave."""
        bookings = read_table(self._spark, self._data_dir, "bookings")
        return self._land(
            bookings, fields, order_expr, AVRO_FORMAT, f"{self.work}/bookings"
        )

    def booking_deliveries(self, fields: Sequence[str]) -> Iterator[str]:
        """Stage the bookings as Avro files one delivery at a time, yielding the staging directory after each.

        The table is first partitioned by delivery, so it is scanned once regardless of the number of deliveries.
        """
        bookings = read_table(self._spark, self._data_dir, "bookings")
        staging_dir = f"{self.work}/bookings"
        columns = dict.fromkeys([*fields, "delivery_no"])
        partitioned = write_table(
            bookings.select(*columns),
            f"{self.work}/deliveries",
            "delivery_no",
            open_files=_MAX_OPEN_FILES,
        )
        for (delivery_no,) in (
            partitioned.select("delivery_no")
            .distinct()
            .orderBy("delivery_no")
            .collect()
        ):
            partitioned.filter(
                partitioned["delivery_no"].eqNullSafe(delivery_no)
            ).select(*fields).write.save(staging_dir, AVRO_FORMAT, "append")
            yield staging_dir

    def log_waves(self) -> Iterator[str]:
        """Stage the weather log in timestamp order, yielding the staging directory after each wave."""
        weather_log = read_table(self._spark, self._data_dir, "weather_log")
        return self._land(
            weather_log,
            weather_log.columns,
            "unix_seconds(timestamp)",
            "parquet",
            f"{self.work}/weather_log",
        )

    def booking_backlog(self, fields: Sequence[str]) -> tuple[str, Run]:
        """Stage all waves at once, for jobs that also read the directory in batch.

        Returns the staging directory and a run config sized for roughly one micro-batch per wave.
        """
        *_, staging_dir = self.booking_waves(fields)
        return staging_dir, replace(
            self.run,
            max_files=math.ceil(
                files.count_files(self._spark, staging_dir) / self._waves
            ),
        )

    def _land(
        self,
        df: DataFrame,
        fields: Sequence[str],
        order_expr: str,
        file_format: str,
        staging_dir: str,
    ) -> Iterator[str]:
        """Stage rows in equal-width ranges of the integer ``order_expr``, nulls first. A wave may be empty."""
        min_value, max_value, row_count = df.selectExpr(
            f"nvl(min({order_expr}), 0)", f"nvl(max({order_expr}), 0)", "count(*)"
        ).first()
        rows_per_file = max(
            row_count // (self._waves * self._cores), _MIN_ROWS_PER_FILE
        )
        upper_bounds = [
            max_value - (max_value - min_value + 1) * remaining // self._waves
            for remaining in reversed(range(self._waves))
        ]
        range_filters = [
            f"{order_expr} > {start} AND {order_expr} <= {end}"
            for start, end in pairwise(upper_bounds)
        ]
        for wave_filter in [
            f"{order_expr} IS NULL OR {order_expr} <= {upper_bounds[0]}",
            *range_filters,
        ]:
            df.filter(wave_filter).select(*fields).write.save(
                staging_dir, file_format, "append", maxRecordsPerFile=rows_per_file
            )
            yield staging_dir
