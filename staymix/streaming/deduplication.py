"""Deduplicate repeated and resent bookings in the stream while preserving amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import exprs
from staymix.schemas import BOOKING_FIELD_TYPES, to_ddl
from staymix.sources.bookings import stream_bookings
from staymix.sources.parquet import read_output, write_batch
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run, use_rocksdb_state_store
from staymix.streaming.sightings import (
    BATCH_FILE_COLUMN,
    now_and_formerly,
    distinct_per_file_expr,
    with_file_lineage,
)

_DEDUP_KEY = ["id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt"]
FIELDS = [*_DEDUP_KEY, "delivery_no"]


def start_deduplication(
    spark: SparkSession, bookings: str, output: str, run: Run
) -> StreamingQuery:
    """Append each distinct booking to a Parquet table once. Deliveries must arrive in order.

    Duplicates can arrive arbitrarily late, so state is never evicted. ``dropDuplicates`` would keep an arbitrary
    delivery when a micro-batch holds several, whereas an aggregation can keep the lowest ``delivery_no``.
    """
    run.claim(spark, [output], [bookings])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with now_and_formerly(batch_df) as history:
            new_bookings = history.filter("size(formerly) = 0").selectExpr(
                *_DEDUP_KEY, "array_min(now) AS first_delivery_no"
            )
            write_batch(new_bookings, batch_id, output)

    stream = with_file_lineage(stream_bookings(spark, bookings, FIELDS, run.max_files))
    with use_rocksdb_state_store(spark):
        return run.each_batch(
            stream.groupBy(*_DEDUP_KEY, BATCH_FILE_COLUMN).agg(
                *exprs(distinct_per_file_expr("delivery_no"))
            ),
            process_batch,
        )


def read_distinct_bookings(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated bookings written so far."""
    return read_output(
        spark,
        output,
        f"{to_ddl(BOOKING_FIELD_TYPES, _DEDUP_KEY)}, first_delivery_no BIGINT",
    )


def stream_bookings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return the deduplicated bookings."""
    replay = Replay(spark, data_dir)
    for bookings in replay.booking_waves(FIELDS):
        query = start_deduplication(spark, bookings, replay.output, replay.run)
        query.awaitTermination()
    return read_distinct_bookings(spark, replay.output)
