"""Continuously append warm-day bookings to a table, each with its check-in temperature and stay type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions.weather import is_warm
from staymix.operators.bookings import prepare_stays
from staymix.operators.skew import lookup_join
from staymix.operators.weather import temperatures
from staymix.schemas import CHECKIN_KEY, STAY_FIELDS, UPDATE_YEAR
from staymix.sources.bookings import stream_bookings
from staymix.sources.logs import read_log
from staymix.sources.parquet import read_output, write_batch
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run

FIELDS = ["id", *STAY_FIELDS]
_STAY_COLUMNS = [
    "id",
    "hotel_id",
    "srch_ci",
    "withChildren",
    "durationOfStay",
    "stay_type",
]
_SCHEMA = (
    "id BIGINT, hotel_id BIGINT, srch_ci STRING, withChildren BOOLEAN, durationOfStay INT, stay_type STRING, "
    "avg_tmpr_c DOUBLE"
)


def start_enrichment(
    spark: SparkSession,
    bookings: str,
    weather: str,
    output: str,
    run: Run,
    year: int = UPDATE_YEAR,
) -> StreamingQuery:
    """Append a year's warm-day bookings to a Parquet table, using a static weather snapshot.

    The join runs per micro-batch, so it can salt the keys that are skewed in that batch. The job is stateless.
    """
    run.claim(spark, [output], [bookings, weather], year=year)
    warm_days = run.frozen(
        spark,
        "temperatures",
        lambda: temperatures(read_log(spark, weather), [year]).filter(is_warm()),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            lookup_join(batch_df, warm_days, CHECKIN_KEY, "inner").selectExpr(
                *_STAY_COLUMNS, "avg_tmpr_c"
            ),
            batch_id,
            output,
        )

    stream = prepare_stays(
        stream_bookings(spark, bookings, FIELDS, run.max_files), [year]
    ).selectExpr(*_STAY_COLUMNS)
    return run.each_batch(stream, process_batch)


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """Read the enriched bookings written so far."""
    return read_output(spark, output, _SCHEMA)


def stream_bookings_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the enriched 2017 warm-day bookings."""
    replay = Replay(spark, data_dir)
    for bookings in replay.booking_waves(FIELDS):
        query = start_enrichment(
            spark, bookings, replay.weather, replay.output, replay.run
        )
        query.awaitTermination()
    return read_enriched(spark, replay.output)
