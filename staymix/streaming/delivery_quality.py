"""Track data quality per booking delivery: duplicates, resends, unusable rows and the share of erroneous stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import PRECEDING_ROWS_FRAME, exprs
from staymix.functions.stays import ERRONEOUS
from staymix.operators.bookings import classify
from staymix.operators.tallies import TALLY_INPUT_FIELDS
from staymix.sources.bookings import stream_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run, use_rocksdb_state_store
from staymix.streaming.sightings import (
    BATCH_FILE_COLUMN,
    now_and_formerly,
    distinct_per_file_expr,
    with_file_lineage,
)

_ROW_COUNT_CONDITIONS = {
    "row_cnt": "true",
    "unusable_cnt": "hotel_id IS NULL OR checkin_date IS NULL",
    "erroneous_cnt": f"stay_type = '{ERRONEOUS.label}'",
}
_SCHEMA = (
    "delivery_no BIGINT, row_cnt BIGINT, repeat_cnt BIGINT, resent_cnt BIGINT, unusable_cnt BIGINT, "
    "erroneous_cnt BIGINT, erroneous_share DOUBLE, earlier_erroneous_share DOUBLE"
)


def start_delivery_quality(
    spark: SparkSession, bookings: str, table: str, run: Run
) -> StreamingQuery:
    """Maintain a metrics table with one row per delivery, upserted as the delivery's files arrive."""
    run.claim(spark, [table], [bookings])
    metrics_table = KeyedTable(spark, table, _SCHEMA, ["delivery_no"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_metrics = metrics_table.read().selectExpr(
            "delivery_no",
            *_ROW_COUNT_CONDITIONS,
            "row_cnt - repeat_cnt AS ids",
            "resent_cnt",
        )
        with now_and_formerly(batch_df) as history:
            metrics_table.upsert(
                _aggregate_delivery_metrics(
                    _compute_metric_updates(history).unionByName(stored_metrics)
                ),
                batch_id,
            )

    stays = classify(
        with_file_lineage(
            stream_bookings(spark, bookings, TALLY_INPUT_FIELDS, run.max_files)
        )
    )
    with use_rocksdb_state_store(spark):
        return run.each_batch(_states(stays), process_batch)


def read_metrics(spark: SparkSession, table: str) -> DataFrame:
    """Read the quality metrics for all deliveries processed so far."""
    return KeyedTable(spark, table, _SCHEMA, ["delivery_no"]).read()


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bookings and return the quality metrics for each delivery."""
    replay = Replay(spark, data_dir)
    for bookings in replay.booking_waves(TALLY_INPUT_FIELDS):
        query = start_delivery_quality(spark, bookings, replay.output, replay.run)
        query.awaitTermination()
    return read_metrics(spark, replay.output)


def _states(stays: DataFrame) -> DataFrame:
    """Track deliveries per booking id and row counts per delivery in a single stateful aggregation."""
    grouped = stays.groupingSets(
        [["id", BATCH_FILE_COLUMN], ["delivery_no", BATCH_FILE_COLUMN]],
        "id",
        "delivery_no",
        BATCH_FILE_COLUMN,
    )
    count_exprs = (
        f"count_if({condition}) AS {name}"
        for name, condition in _ROW_COUNT_CONDITIONS.items()
    )
    return grouped.agg(
        *exprs(distinct_per_file_expr("delivery_no"), *count_exprs)
    ).drop("delivery_no")


def _compute_metric_updates(history: DataFrame) -> DataFrame:
    """Return running row counts for each updated delivery, and per-delivery deltas for each updated booking id.

    An id counts as resent in every delivery containing it except the lowest-numbered one.
    """
    already_seen_expr = "array_contains(formerly, delivery_no)"
    return history.selectExpr("*", "explode(now) AS delivery_no").selectExpr(
        "delivery_no",
        *(f"IF(id IS NULL, {name}, 0) AS {name}" for name in _ROW_COUNT_CONDITIONS),
        f"int(id IS NOT NULL AND NOT {already_seen_expr}) AS ids",
        f"int(delivery_no > array_min(now)) - int({already_seen_expr} AND delivery_no > array_min(formerly)) AS resent_cnt",
    )


def _aggregate_delivery_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate to one row per delivery, keeping the window sort small. Row counts only grow, so max is the latest."""
    latest_count_exprs = (f"max({name}) AS {name}" for name in _ROW_COUNT_CONDITIONS)
    deliveries = metrics.groupBy("delivery_no").agg(
        *exprs(*latest_count_exprs, "sum(ids) AS ids", "sum(resent_cnt) AS resent_cnt")
    )
    preceding_window = f"OVER (ORDER BY delivery_no {PRECEDING_ROWS_FRAME})"
    return deliveries.selectExpr(
        "*",
        "row_cnt - ids AS repeat_cnt",
        "erroneous_cnt / row_cnt AS erroneous_share",
        f"sum(erroneous_cnt) {preceding_window} / sum(row_cnt) {preceding_window} AS earlier_erroneous_share",
    )
