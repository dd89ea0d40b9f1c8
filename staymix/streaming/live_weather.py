"""Maintain a profile from booking and weather streams whose events can interleave in any order.

A stream-stream join can't retract a match and would have to keep every booking in state. Instead, a state table holds
booking counts for each hotel and day of the year, along with that day's latest warm/cold classification (``verdict``).
The profile is updated with the delta between each affected day's new and previous contribution.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import exprs
from staymix.functions.dates import parse_epoch_day
from staymix.functions.stays import (
    COUNT_COLUMNS,
    COUNTS_DDL,
    to_count_columns,
    sum_counts,
)
from staymix.operators.bookings import prepare_stays
from staymix.operators.weather import get_checkin_records, with_verdict
from staymix.schemas import CHECKIN_KEY, GROUP, GROUP_DDL, STAY_FIELDS, UPDATE_YEAR
from staymix.sources.bookings import stream_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.logs import stream_log
from staymix.sources.scratch import cached
from staymix.streaming.profile_table import (
    make_profile_delta_writer,
    read_profile_table,
)
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run

_KEY = [*CHECKIN_KEY, "withChildren"]
_DAILY_STATE_SCHEMA = (
    f"{GROUP_DDL}, srch_ci STRING, {COUNTS_DDL}, "
    "verdict STRUCT<timestamp: TIMESTAMP, log_offset: BIGINT, log_partition: BIGINT, warm: BOOLEAN>"
)


def start_live_weather_profile(
    spark: SparkSession,
    bookings: str,
    weather: str,
    table: str,
    run: Run,
    year: int = UPDATE_YEAR,
) -> StreamingQuery:
    """Maintain a year's profile, adding pending bookings on late warm readings and retracting them on cold corrections.

    A single checkpoint tracks the offsets of both streams, and late data is never dropped.
    """
    run.claim(spark, [table], [bookings, weather], year=year)
    state_table = KeyedTable(
        spark,
        f"{run.checkpoint}/ledger",
        _DAILY_STATE_SCHEMA,
        _KEY,
        position=parse_epoch_day("srch_ci"),
    )
    write_deltas = make_profile_delta_writer(spark, table)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        # Write the state table last so that a retried micro-batch still reads the previous state.
        with cached(events), cached(
            _compute_daily_state_updates(events, state_table.lookup(events))
        ) as state_updates:
            delta_exprs = (
                f"IF(verdict.warm, {column}, 0) - counted_{column} AS {column}"
                for column in COUNT_COLUMNS
            )
            write_deltas(state_updates.selectExpr(*GROUP, *delta_exprs), batch_id)
            state_table.upsert(state_updates, batch_id)

    stays = prepare_stays(
        stream_bookings(spark, bookings, STAY_FIELDS, run.max_files), [year]
    ).filter("hotel_id IS NOT NULL")
    weather_records = with_verdict(
        get_checkin_records(stream_log(spark, weather, run.max_files), [year])
    )
    weather_events = weather_records.selectExpr(
        *CHECKIN_KEY, "explode(array(false, true)) AS withChildren", "verdict"
    )
    events = stays.selectExpr(*_KEY, *to_count_columns()).unionByName(
        weather_events, allowMissingColumns=True
    )
    return run.each_batch(events.fillna(0, COUNT_COLUMNS), process_batch)


def stream_profile_live_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both the bookings and the weather log and return the 2017 profile."""
    replay = Replay(spark, data_dir)
    for bookings_path, weather_path in zip(
        replay.booking_waves(STAY_FIELDS), replay.log_waves()
    ):
        query = start_live_weather_profile(
            spark, bookings_path, weather_path, replay.output, replay.run
        )
        query.awaitTermination()
    return read_profile_table(spark, replay.output)


def _compute_daily_state_updates(
    events: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return the updated state rows, each with its previous contribution to the profile as ``counted_<count>``."""
    combined = events.selectExpr("*", "false AS stored").unionByName(
        previous_state.selectExpr("*", "true AS stored")
    )
    previous_count_exprs = sum_counts("stored AND verdict.warm", "counted_")
    return combined.groupBy(*_KEY).agg(
        *exprs(*sum_counts(), "max(verdict) AS verdict", *previous_count_exprs)
    )
