"""Sessionize each group's bookings by the inactivity gap between arrivals.

A session is a tally with its first and last arrival times. Sessions can be merged in any order, so a late-arriving
booking can extend a session, merge two, or start a new one between them.
"""

from pyspark.sql import DataFrame

from staymix.functions import PRECEDING_ROWS_FRAME, exprs
from staymix.operators.tallies import merge_tally_exprs, tally_exprs, tally_ddl
from staymix.schemas import BOOKING_ORDER, GROUP

IDLE_TIMEOUT_MS = 2000
_ARRIVAL_ORDER = ["arrived_at", *BOOKING_ORDER]
SESSION_TALLY_DDL = tally_ddl(_ARRIVAL_ORDER)
SESSION_BOUND_COLUMNS = ["first_arrived_at", "last_arrived_at"]


def build_partial_sessions(stay_counts: DataFrame, idle_ms: int) -> DataFrame:
    """Reduce pre-aggregated stays to one partial session per group and ``arrived_at`` bucket spanning ``idle_ms``."""
    micros = "unix_micros(arrived_at)"
    buckets = stay_counts.groupBy(
        *exprs(*GROUP, f"{micros} - pmod({micros}, {1000 * idle_ms + 1}) AS stretch")
    )
    bounds = [
        "min(arrived_at) AS first_arrived_at",
        "max(arrived_at) AS last_arrived_at",
    ]
    return buckets.agg(*exprs(*bounds, *tally_exprs(_ARRIVAL_ORDER))).drop("stretch")


def merge_sessions(partial_sessions: DataFrame, idle_ms: int) -> DataFrame:
    """Merge a group's partial sessions that overlap or are at most ``idle_ms`` apart. Elapsed time caps their count."""
    window = (
        f"PARTITION BY {', '.join(GROUP)} ORDER BY {', '.join(SESSION_BOUND_COLUMNS)}"
    )
    gap = f"unix_micros(first_arrived_at) - max(unix_micros(last_arrived_at)) OVER ({window} {PRECEDING_ROWS_FRAME})"
    flagged = partial_sessions.selectExpr("*", f"{gap} > {1000 * idle_ms} AS opens")
    sessions = flagged.selectExpr(
        "*", f"count_if(opens) OVER ({window}) AS session"
    ).groupBy(*GROUP, "session")
    bounds = [
        "min(first_arrived_at) AS first_arrived_at",
        "max(last_arrived_at) AS last_arrived_at",
    ]
    return sessions.agg(*exprs(*bounds, *merge_tally_exprs())).drop("session")
