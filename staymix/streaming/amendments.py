"""Maintain a profile under booking amendments by retracting the previous version's counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import exprs
from staymix.operators.bookings import prepare_stays
from staymix.operators.profiles import count_daily_stays, join_warm_days
from staymix.operators.tallies import TALLY_INPUT_FIELDS
from staymix.schemas import STAY_FIELDS, UPDATE_YEAR
from staymix.sources.bookings import stream_bookings
from staymix.streaming.profile_table import (
    make_profile_delta_writer,
    read_profile_table,
)
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run, use_rocksdb_state_store
from staymix.streaming.sightings import (
    BATCH_FILE_COLUMN,
    now_and_formerly,
    distinct_per_file_expr,
    with_file_lineage,
)


def build_booking_changelog(history: DataFrame) -> DataFrame:
    """Return each booking's latest version in ``now`` with ``sign`` 1, and in ``formerly`` with ``sign`` -1."""
    latest_versions = history.selectExpr(
        "array_max(now).stay AS new", "array_max(formerly).stay AS old"
    )
    changelog = latest_versions.selectExpr("stack(2, new, 1, old, -1) AS (stay, sign)")
    return changelog.filter("stay IS NOT NULL").selectExpr("stay.*", "sign")


def start_amended_profile(
    spark: SparkSession,
    bookings: str,
    weather: str,
    table: str,
    run: Run,
    year: int = UPDATE_YEAR,
) -> StreamingQuery:
    """Maintain a year's profile, counting only each booking's latest delivery regardless of arrival order."""
    run.claim(spark, [table], [bookings, weather], year=year)
    warm_days = run.warm_days(spark, weather, [year])
    write_delta = make_profile_delta_writer(spark, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with now_and_formerly(batch_df) as history:
            write_delta(
                join_warm_days(
                    count_daily_stays(
                        prepare_stays(build_booking_changelog(history), [year]),
                        weight="sign",
                    ),
                    warm_days,
                ),
                batch_id,
            )

    versions_expr = distinct_per_file_expr(
        f"struct(delivery_no, struct({', '.join(STAY_FIELDS)}) AS stay)"
    )
    stream = with_file_lineage(
        stream_bookings(spark, bookings, TALLY_INPUT_FIELDS, run.max_files)
    )
    with use_rocksdb_state_store(spark):
        return run.each_batch(
            stream.groupBy("id", BATCH_FILE_COLUMN).agg(*exprs(versions_expr)),
            process_batch,
        )


def stream_profile_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bookings and return the 2017 profile based on each booking's latest version."""
    replay = Replay(spark, data_dir)
    for bookings in replay.booking_waves(TALLY_INPUT_FIELDS):
        query = start_amended_profile(
            spark, bookings, replay.weather, replay.output, replay.run
        )
        query.awaitTermination()
    return read_profile_table(spark, replay.output)
