"""Expire idle groups by processing time, for booking files without arrival timestamps."""

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staymix.functions import exprs
from staymix.functions.stays import COUNT_COLUMNS, COUNTS_DDL, STAY_TYPES
from staymix.operators.bookings import prepare_stays
from staymix.operators.latest import latest_per_key
from staymix.operators.sessions import IDLE_TIMEOUT_MS
from staymix.operators.tallies import (
    LAST_POSITION_COLUMNS,
    TALLY_COLUMNS,
    TALLY_INPUT_FIELDS,
    apply_tallies,
    join_baseline,
    weigh_lots,
)
from staymix.schemas import (
    BOOKING_ORDER,
    CHECKIN_KEY,
    GROUP,
    GROUP_DDL,
    TIMESTAMPED_PROFILE_SCHEMA,
    STAY_FIELDS,
    UPDATE_YEAR,
)
from staymix.session import configured
from staymix.sources.bookings import stream_bookings
from staymix.sources.parquet import read_output, write_batch
from staymix.sources.tables import read_profile
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run

_SESSION_FIELDS = ["first_ms", "last_ms", *TALLY_COLUMNS]
_SESSION_DDL = ", ".join(
    [
        "first_ms BIGINT, last_ms BIGINT",
        COUNTS_DDL,
        *(f"{column} STRING" for column in LAST_POSITION_COLUMNS),
    ]
)
_STAY_TYPES_BY_LABEL = {stay_type.label: stay_type for stay_type in STAY_TYPES}
# Encode a booking's position as an order-preserving string, nulls first. pandas would round nullable integers.
_SORTABLE_POSITION_EXPR = " || ".join(
    f"nvl(lpad(hex({name} ^ shiftleft(1L, 63)), 16, '0'), '-')"
    for name in BOOKING_ORDER
)
_CHANGES_SCHEMA = f"{TIMESTAMPED_PROFILE_SCHEMA}, first_arrived_at TIMESTAMP, expired BOOLEAN, batch_id BIGINT"


def start_idle_timeout(
    spark: SparkSession,
    bookings: str,
    weather: str,
    baseline: str,
    output: str,
    run: Run,
    year: int = UPDATE_YEAR,
    idle_ms: int = IDLE_TIMEOUT_MS,
) -> StreamingQuery:
    """Write each micro-batch's changed sessions to ``<output>/batch_id=<n>``, closing those that have been idle.

    A session starts from the baseline. After more than ``idle_ms`` of processing time without a counted booking, it
    emits one ``expired`` row and is evicted from state, even if no file arrives. Its timestamps are monotonic.
    """
    run.claim(
        spark, [output], [bookings, weather, baseline], year=year, idle_ms=idle_ms
    )
    warm_days = run.warm_days(spark, weather, [year])
    baseline_df = run.baseline(spark, baseline)

    def update_group(
        group_key: tuple, tallies: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame(
            [
                dict(zip(GROUP, group_key)) | row
                for row in _update_session_state(state, tallies, idle_ms)
            ]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamp_exprs = [
            "timestamp_millis(batch_ms) AS batch_timestamp",
            "timestamp_millis(first_ms) AS first_arrived_at",
        ]
        keys = [*GROUP, "batch_timestamp", "first_arrived_at", "expired"]
        write_batch(
            apply_tallies(
                batch_df.selectExpr("*", *timestamp_exprs), baseline_df, keys
            ),
            batch_id,
            output,
        )

    stays = prepare_stays(
        stream_bookings(spark, bookings, TALLY_INPUT_FIELDS, run.max_files), [year]
    )
    stays_with_position = stays.selectExpr(
        "*", "1L AS booking_cnt", f"{_SORTABLE_POSITION_EXPR} AS position"
    )
    partial_counts = _combine_within_partitions(
        stays_with_position, [*CHECKIN_KEY, "withChildren", "stay_type"]
    )
    tallies = _combine_within_partitions(
        weigh_lots(partial_counts, warm_days), [*GROUP, "stay_type"]
    )
    # Timeouts fire only in a micro-batch, so this source forces one. Spark's no-data batches would never let a drain end.
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .where("false")
        .select()
    )
    groups = tallies.unionByName(heartbeat, allowMissingColumns=True).groupBy(*GROUP)
    output_schema = f"{GROUP_DDL}, {_SESSION_DDL}, batch_ms BIGINT, expired BOOLEAN"
    session_updates = groups.applyInPandasWithState(
        update_group,
        output_schema,
        _SESSION_DDL,
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    with configured(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        return run.each_batch(session_updates, process_batch, every_ms=idle_ms // 2)


def read_session_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read all session changes. A session is identified by its group and ``first_arrived_at``."""
    return read_output(spark, output, _CHANGES_SCHEMA)


def compute_total_counts(changes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return each group's baseline, counted once, plus the increments from all its sessions."""
    session_counts = changes.selectExpr(
        *GROUP, *COUNT_COLUMNS, "batch_id", "NOT expired AS is_open"
    )
    open_sessions = latest_per_key(
        session_counts, GROUP, ["batch_id", "is_open"]
    ).where("is_open")
    sessions = join_baseline(
        session_counts.where("NOT is_open").unionByName(open_sessions), baseline
    )
    return sessions.groupBy(*GROUP).agg(
        *exprs(
            *(
                f"int(max(seed_{column}) + sum({column} - seed_{column})) AS {column}"
                for column in COUNT_COLUMNS
            )
        )
    )


def stream_idle_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 2017 bookings with only the four ``STAY_FIELDS`` and return the baseline plus all session counts."""
    replay = Replay(spark, data_dir)
    for bookings in replay.booking_waves(STAY_FIELDS):
        query = start_idle_timeout(
            spark, bookings, replay.weather, replay.baseline, replay.output, replay.run
        )
        query.awaitTermination()
    return compute_total_counts(
        read_session_changes(spark, replay.output), read_profile(spark, replay.baseline)
    )


def _combine_within_partitions(
    partial_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate by key within each Arrow batch of a partition. Unlike a streaming aggregation, it is stateless."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys)
                .aggregate([("booking_cnt", "sum"), ("position", "max")])
            )
            yield from aggregated.rename_columns(batch.schema.names).to_batches()

    projected = partial_counts.select(*keys, "booking_cnt", "position")
    return projected.mapInArrow(aggregate_batches, projected.schema.toNullable())


def _update_session_state(
    state: GroupState, tallies: Iterable[pd.DataFrame], idle_ms: int
) -> Iterator[dict]:
    """Expire a group's session if it has been idle, then add the new tallies. Yield one row per changed session."""
    now_ms = state.getCurrentProcessingTimeMs()
    session = dict(zip(_SESSION_FIELDS, state.get)) if state.exists else {}
    if session and now_ms - session["last_ms"] > idle_ms:
        yield session | {"batch_ms": now_ms, "expired": True}
        state.remove()
        session = {}
    if state.hasTimedOut:
        return
    arrival_ms = max(now_ms, session["last_ms"] + 1) if session else now_ms
    session = session or dict.fromkeys(_SESSION_FIELDS) | dict.fromkeys(
        COUNT_COLUMNS, 0
    ) | {"first_ms": arrival_ms}
    session["last_ms"] = arrival_ms
    for pdf in tallies:
        for label, count, position in zip(
            pdf["stay_type"], pdf["booking_cnt"].tolist(), pdf["position"]
        ):
            stay_type = _STAY_TYPES_BY_LABEL[label]
            session[stay_type.count] += count
            session[f"last_{stay_type.name}"] = max(
                session[f"last_{stay_type.name}"] or "", f"{arrival_ms:016X}{position}"
            )
    state.update(tuple(session.values()))
    state.setTimeoutDuration(max(1, arrival_ms + idle_ms - now_ms))
    yield session | {"batch_ms": arrival_ms, "expired": False}
