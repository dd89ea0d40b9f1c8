"""Raise an alert when a hotel's weather feed stops reporting, and close it when the feed resumes.

A hotel's state is its *spans*: activity intervals with no gap above the threshold. Spans are separated by more than
the threshold, so the elapsed time bounds the state size. Merging is order-independent: a late record that falls
within a gap shortens or retracts that gap's alert.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import PRECEDING_ROWS_FRAME, exprs
from staymix.functions.dates import MICROS_PER_HOUR
from staymix.operators.weather import get_checkin_records
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.logs import stream_log
from staymix.sources.scratch import cached
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run

_FEED_STATE_SCHEMA = "hotel_id BIGINT, spans ARRAY<STRUCT<since: BIGINT, until: BIGINT>>, last_seen BIGINT"
_LAST_SEEN_SCHEMA = "last_seen BIGINT, hotel_id BIGINT"
_ALERT_SCHEMA = "hotel_id BIGINT, silent_since TIMESTAMP, resumed_at TIMESTAMP"
_ALERT_KEY = ["hotel_id", "silent_since"]
_MIN_TIMESTAMP_MICROS = -(2**62)


def start_silence_alerts(
    spark: SparkSession, weather: str, table: str, run: Run, silence_hours: int = 72
) -> StreamingQuery:
    """Maintain a table of alerts for feed gaps longer than ``silence_hours``. An open alert has a null ``resumed_at``.

    Event time is the latest timestamp across all hotels, so an alert doesn't wait for the hotel's next record.
    """
    run.claim(spark, [table], [weather], silence_hours=silence_hours)
    state_table = KeyedTable(
        spark, f"{run.checkpoint}/feeds", _FEED_STATE_SCHEMA, ["hotel_id"]
    )
    # Each hotel's last-seen time per micro-batch, clustered by time to find the feeds that have just timed out.
    last_seen_index = KeyedTable(
        spark, f"{run.checkpoint}/heard", _LAST_SEEN_SCHEMA, ["last_seen", "hotel_id"]
    )
    alert_table = KeyedTable(spark, table, _ALERT_SCHEMA, _ALERT_KEY)
    max_gap_micros = silence_hours * MICROS_PER_HOUR

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if alert_table.version == batch_id:
            return
        time_buckets = batch_df.groupBy(
            *exprs("hotel_id", f"instant - pmod(instant, {max_gap_micros}) AS slot")
        )
        span_expr = (
            "array(struct(min(instant) AS since, max(instant) AS until)) AS spans"
        )
        with cached(time_buckets.agg(*exprs(span_expr))) as new_spans:
            state_table.merge(
                new_spans, lambda df: _merge_spans(df, max_gap_micros), batch_id
            )
        updated_hotels = state_table.read_last_upsert().select("last_seen", "hotel_id")
        last_seen_index.upsert(updated_hotels, batch_id)

        # Alerts can change only for hotels that have new records or have just timed out.
        previous_event_time = alert_table.notes.get("clock", _MIN_TIMESTAMP_MICROS)
        event_time = updated_hotels.selectExpr(
            f"greatest(max(last_seen), {previous_event_time})"
        ).first()[0]
        affected_hotels = updated_hotels.union(
            last_seen_index.between(
                previous_event_time - max_gap_micros, event_time - max_gap_micros - 1
            )
        )
        gaps = _find_feed_gaps(
            state_table.lookup(affected_hotels), event_time - max_gap_micros
        )
        alert_table.replace(
            alert_table.lookup(affected_hotels, ["hotel_id"]),
            gaps,
            batch_id,
            clock=event_time,
        )

    records = get_checkin_records(
        stream_log(spark, weather, run.max_files).filter("timestamp IS NOT NULL")
    )
    return run.each_batch(
        records.selectExpr("hotel_id", "unix_micros(timestamp) AS instant"),
        process_batch,
    )


def read_silence_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Read all open and closed alerts."""
    return KeyedTable(spark, table, _ALERT_SCHEMA, _ALERT_KEY).read()


def stream_feed_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather log and return every gap of over three days in a hotel's feed."""
    replay = Replay(spark, data_dir)
    for weather in replay.log_waves():
        query = start_silence_alerts(spark, weather, replay.output, replay.run)
        query.awaitTermination()
    return read_silence_alerts(spark, replay.output)


def _merge_spans(feeds: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge each hotel's spans that overlap or are at most ``max_gap_micros`` apart."""
    window_spec = "PARTITION BY hotel_id ORDER BY since, until"
    follows_gap_expr = f"since - {max_gap_micros} > max(until) OVER ({window_spec} {PRECEDING_ROWS_FRAME})"
    flagged = feeds.selectExpr("hotel_id", "inline(spans)").selectExpr(
        "*", f"{follows_gap_expr} AS after_silence"
    )
    numbered = flagged.selectExpr(
        "*", f"count_if(after_silence) OVER ({window_spec}) AS span"
    )
    spans = numbered.groupBy("hotel_id", "span").agg(
        *exprs("min(since) AS since", "max(until) AS until")
    )
    return spans.groupBy("hotel_id").agg(
        *exprs(
            "sort_array(collect_list(struct(since, until))) AS spans",
            "max(until) AS last_seen",
        )
    )


def _find_feed_gaps(feeds: DataFrame, cutoff_micros: int) -> DataFrame:
    """Return the gap after each span. A hotel's last span is included only if it ended before ``cutoff_micros``."""
    span_ends = feeds.selectExpr("*", "posexplode(spans.until) AS (span, until)")
    return span_ends.filter(f"until < last_seen OR until < {cutoff_micros}").selectExpr(
        "hotel_id",
        "timestamp_micros(until) AS silent_since",
        "timestamp_micros(get(spans, span + 1).since) AS resumed_at",
    )
