"""Expire a group's profile session after an inactivity gap, and start its next session from the baseline.

A watermark would silently drop late bookings, so sessions are stored in a table clustered by last arrival time
instead. A micro-batch reads only the open sessions at the end of the table, and scans further back only as far as
its earliest booking requires.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.operators.bookings import prepare_stays
from staymix.operators.sessions import (
    IDLE_TIMEOUT_MS,
    SESSION_TALLY_DDL,
    SESSION_BOUND_COLUMNS,
    merge_sessions,
    build_partial_sessions,
)
from staymix.operators.tallies import (
    PREAGGREGATION_KEY,
    TALLY_COLUMNS,
    TALLY_INPUT_FIELDS,
    apply_tallies,
)
from staymix.schemas import GROUP, GROUP_DDL, PROFILE_METRICS_DDL, UPDATE_YEAR
from staymix.sources.bookings import stream_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.scratch import cached
from staymix.streaming.lots import batch_warm_lots
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run

FIELDS = [*TALLY_INPUT_FIELDS, "arrived_at"]
_SCHEMA = (
    f"{GROUP_DDL}, last_arrived_at TIMESTAMP, {PROFILE_METRICS_DDL}, expired BOOLEAN, "
    f"first_arrived_at TIMESTAMP, _tally STRUCT<{SESSION_TALLY_DDL}>"
)
_LAST_ARRIVAL_MICROS_EXPR = "unix_micros(last_arrived_at)"


def start_expiring_profile(
    spark: SparkSession,
    bookings: str,
    weather: str,
    baseline: str,
    table: str,
    run: Run,
    year: int = UPDATE_YEAR,
    idle_ms: int = IDLE_TIMEOUT_MS,
) -> StreamingQuery:
    """Maintain a session table, replacing each open session with a single closed row when it expires.

    A session expires once any counted booking arrives more than ``idle_ms`` after the session's last one. Files may be
    out of order: a late booking adds or corrects a closed session. A null ``arrived_at`` defaults to the batch time.
    """
    run.claim(spark, [table], [bookings, weather, baseline], year=year, idle_ms=idle_ms)
    warm_days = run.warm_days(spark, weather, [year])
    baseline_df = run.baseline(spark, baseline)
    session_table = _open_session_table(spark, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if session_table.version == batch_id:
            return
        with batch_warm_lots(
            batch_df, warm_days, "arrived_at"
        ) as partial_counts, cached(
            build_partial_sessions(partial_counts, idle_ms)
        ) as partial_sessions:
            batch_min_time, batch_max_time = partial_sessions.selectExpr(
                "min(unix_micros(first_arrived_at))",
                f"max({_LAST_ARRIVAL_MICROS_EXPR})",
            ).first()
            if batch_min_time is None:
                return
            previous_event_time = session_table.notes.get("clock", batch_max_time)
            event_time = max(previous_event_time, batch_max_time)
            stored_sessions = session_table.between(
                min(previous_event_time, batch_min_time) - 1000 * idle_ms
            )
            merged = merge_sessions(
                partial_sessions.unionByName(
                    stored_sessions.select(*GROUP, *SESSION_BOUND_COLUMNS, "_tally.*")
                ),
                idle_ms,
            )
            state_exprs = [
                f"{_LAST_ARRIVAL_MICROS_EXPR} < {event_time - 1000 * idle_ms}L AS expired",
                f"struct({', '.join(TALLY_COLUMNS)}) AS _tally",
            ]
            session_table.replace(
                stored_sessions,
                apply_tallies(
                    merged, baseline_df, [*GROUP, *SESSION_BOUND_COLUMNS, *state_exprs]
                ),
                batch_id,
                clock=event_time,
            )

    stays = prepare_stays(
        stream_bookings(spark, bookings, FIELDS, run.max_files), [year]
    )
    arrival_expr = "coalesce(arrived_at, current_timestamp()) AS arrived_at"
    return run.each_batch(
        stays.selectExpr(*PREAGGREGATION_KEY, "id", arrival_expr), process_batch
    )


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Read all sessions with their ``expired`` flag."""
    return _open_session_table(spark, table).read().drop("first_arrived_at")


def read_closed_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Read the sessions that have expired so far."""
    return read_sessions(spark, table).filter("expired").drop("expired")


def stream_profile_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 2017 bookings and return their sessions, each applied to the baseline."""
    replay = Replay(spark, data_dir)
    for bookings in replay.booking_waves(FIELDS):
        query = start_expiring_profile(
            spark, bookings, replay.weather, replay.baseline, replay.output, replay.run
        )
        query.awaitTermination()
    return read_sessions(spark, replay.output)


def _open_session_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        _SCHEMA,
        [*GROUP, "last_arrived_at"],
        position=_LAST_ARRIVAL_MICROS_EXPR,
    )
