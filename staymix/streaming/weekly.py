"""Count bookings per hotel and booking week, closing each week permanently after a grace period.

Spark's built-in watermark would close weeks by micro-batch and silently drop late rows. This job advances its own
watermark per delivery, regardless of micro-batch boundaries, and writes late rows to a side table.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import exprs
from staymix.functions.dates import week_start, utc_date
from staymix.functions.stays import COUNT_COLUMNS, COUNTS_DDL, to_count_columns
from staymix.operators.bookings import classify
from staymix.operators.tallies import TALLY_INPUT_FIELDS
from staymix.schemas import BOOKING_FIELD_TYPES, to_ddl
from staymix.sources.bookings import stream_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.parquet import read_output, write_batch
from staymix.sources.scratch import cached
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run

FIELDS = [*TALLY_INPUT_FIELDS, "date_time"]
_KEY = ["hotel_id", "week_start"]
_SCHEMA = f"hotel_id BIGINT, week_start DATE, {COUNTS_DDL}, late_cnt BIGINT"


@dataclass
class _Watermark:
    """Latest booking date in epoch days, excluding (``settled_day``) and including (``latest_day``) the newest delivery."""

    delivery_no: int | None = None
    settled_day: int | None = None
    latest_day: int | None = None

    def advance(self, delivery_no: int, epoch_day: int) -> int | None:
        """Record a delivery's latest booking day and return the watermark that applies to that delivery's rows."""
        if self.delivery_no is None or delivery_no > self.delivery_no:
            self.delivery_no, self.settled_day = delivery_no, self.latest_day
        self.latest_day = (
            epoch_day if self.latest_day is None else max(epoch_day, self.latest_day)
        )
        return self.settled_day


def start_weekly_counts(
    spark: SparkSession,
    bookings: str,
    table: str,
    late: str,
    run: Run,
    grace_days: int = 14,
) -> StreamingQuery:
    """Maintain weekly counts by stay type, and append late rows to ``late``.

    A week closes once an earlier delivery contains a booking made at least ``grace_days`` after the week's end.
    Deliveries must arrive in order; an out-of-order one uses the newest delivery's watermark, so no week reopens.
    """
    run.claim(spark, [table, late], [bookings], grace_days=grace_days)
    weekly_table = KeyedTable(
        spark, table, _SCHEMA, _KEY, position="unix_date(week_start)"
    )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if weekly_table.version == batch_id:
            return
        watermark = _Watermark(**weekly_table.notes)
        with cached(rows):
            latest_days = sorted(
                rows.groupBy("delivery_no")
                .agg(*exprs("max(unix_date(booked_on))"))
                .collect()
            )
            watermark_by_delivery = {
                delivery_no: watermark.advance(delivery_no, epoch_day)
                for delivery_no, epoch_day in latest_days
            }
            with_late_flag = rows.selectExpr(
                "*", f"{_is_late_expr(watermark_by_delivery, grace_days)} AS late"
            )
            write_batch(
                with_late_flag.filter("late").selectExpr(*FIELDS, "week_start"),
                batch_id,
                late,
            )
            increments = with_late_flag.selectExpr(
                *_KEY, *to_count_columns("int(NOT late)"), "int(late) AS late_cnt"
            )
            weekly_table.merge(
                increments, _sum_weekly_counts, batch_id, **asdict(watermark)
            )

    valid_bookings = classify(
        stream_bookings(spark, bookings, FIELDS, run.max_files).dropna(
            subset=["hotel_id", "date_time"]
        )
    )
    with_booking_date = valid_bookings.selectExpr(
        *FIELDS, "stay_type", f"{utc_date('date_time')} AS booked_on"
    )
    return run.each_batch(
        with_booking_date.selectExpr("*", f"{week_start('booked_on')} AS week_start"),
        process_batch,
    )


def read_weekly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the counts for all weeks, open or closed."""
    return KeyedTable(spark, table, _SCHEMA, _KEY).read()


def read_late_bookings(spark: SparkSession, late: str) -> DataFrame:
    """Read the bookings that arrived after their week had closed."""
    return read_output(
        spark, late, f"{to_ddl(BOOKING_FIELD_TYPES, FIELDS)}, week_start DATE"
    )


def stream_weekly_stay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return the weekly counts, using a 14-day grace period."""
    replay = Replay(spark, data_dir)
    for bookings_path in replay.booking_waves(FIELDS):
        query = start_weekly_counts(
            spark, bookings_path, replay.output, f"{replay.work}/late", replay.run
        )
        query.awaitTermination()
    return read_weekly_counts(spark, replay.output)


def _is_late_expr(watermark_by_delivery: dict[int, int | None], grace_days: int) -> str:
    when_clauses = " ".join(
        f"WHEN {delivery_no}L THEN unix_date(week_start) + 7 + {grace_days} <= {watermark_day}"
        for delivery_no, watermark_day in watermark_by_delivery.items()
        if watermark_day is not None
    )
    return (
        f"CASE delivery_no {when_clauses} ELSE false END" if when_clauses else "false"
    )


def _sum_weekly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY).agg(
        *exprs(
            *(f"sum({column}) AS {column}" for column in [*COUNT_COLUMNS, "late_cnt"])
        )
    )
