"""Tests that booking preparation writes its output without buffering a task's rows in memory."""

from pyspark.sql import DataFrameWriter

from staymix.plans.bookings.preparation import bookings_prepare
from tests.builders import make_booking, collect_sorted_rows, write_tables

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_uses_concurrent_writer_per_year_to_avoid_sort(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        bookings=[
            make_booking(1, f"{year}-05-05", 1) for year in (2017, 2016, 2015, 2017)
        ],
    )
    original_limit = spark.conf.get(MAX_FILE_WRITERS_KEY)
    observed_limits = []
    original_write = DataFrameWriter.parquet

    def spy_write_parquet(*args, **kwargs):
        observed_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    assert collect_sorted_rows(bookings_prepare(spark, data_dir), "checkin_year") == [
        (2016,),
        (2017,),
        (2017,),
    ]
    assert observed_limits == [3]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == original_limit
