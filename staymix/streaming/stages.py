"""Intermediate results of the main streaming job, for tracing how an output value was computed."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.operators.bookings import prepare_stays
from staymix.operators.tallies import PREAGGREGATION_KEY, TALLY_INPUT_FIELDS
from staymix.schemas import GROUP_DDL, STAY_FIELDS, UPDATE_YEAR
from staymix.sources.bookings import stream_bookings
from staymix.sources.parquet import read_output, write_batch
from staymix.streaming.lots import batch_warm_lots
from staymix.streaming.profile_update import start_profile_update_stream, read_changes
from staymix.streaming.replay import Replay

_PREAGGREGATE_SCHEMA = f"{GROUP_DDL}, srch_ci STRING, stay_type STRING, delivery_no BIGINT, booking_cnt BIGINT"


def avro_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four declared booking fields from Avro to one Parquet directory per micro-batch and return the rows."""
    replay = Replay(spark, data_dir)
    bookings_path, run = replay.booking_backlog(["id", *STAY_FIELDS])
    stream = stream_bookings(spark, bookings_path, max_files=run.max_files)
    run.write_batches(stream, replay.output).awaitTermination()
    return read_output(spark, replay.output, stream.schema)


def stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed 2017 bookings with a warm check-in day by hotel, day, children flag, stay type and delivery."""
    replay = Replay(spark, data_dir)
    bookings_path, run = replay.booking_backlog(TALLY_INPUT_FIELDS)
    warm_days = run.warm_days(spark, replay.weather, [UPDATE_YEAR])

    def process_batch(stays: DataFrame, batch_id: int) -> None:
        with batch_warm_lots(stays, warm_days) as preaggregated:
            write_batch(preaggregated, batch_id, replay.output)

    stays = prepare_stays(
        stream_bookings(spark, bookings_path, TALLY_INPUT_FIELDS, run.max_files),
        [UPDATE_YEAR],
    )
    run.each_batch(
        stays.selectExpr(*PREAGGREGATION_KEY, "id"), process_batch
    ).awaitTermination()
    batch_counts = read_output(spark, replay.output, _PREAGGREGATE_SCHEMA)
    return batch_counts.groupBy(*PREAGGREGATION_KEY).agg(
        *exprs("sum(booking_cnt) AS booking_cnt")
    )


def stream_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's changed rows from replaying 2017 on top of the baseline, one delivery per micro-batch."""
    replay = Replay(spark, data_dir)
    warm_days = replay.run.warm_days(spark, replay.weather, [UPDATE_YEAR])
    baseline = replay.run.baseline(spark, replay.baseline)
    for bookings_path in replay.booking_deliveries(TALLY_INPUT_FIELDS):
        start_profile_update_stream(
            spark, bookings_path, warm_days, baseline, replay.output, replay.run
        ).awaitTermination()
    return read_changes(spark, replay.output).drop("batch_timestamp")
