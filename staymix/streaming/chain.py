"""End-to-end pipeline: compact and publish the weather, build a baseline profile, and stream the next year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions.stays import to_count_columns
from staymix.functions.weather import is_warm
from staymix.operators.bookings import prepare_stays
from staymix.operators.latest import latest_per_key
from staymix.operators.profiles import to_profile
from staymix.operators.skew import lookup_join
from staymix.operators.tallies import TALLY_INPUT_FIELDS
from staymix.operators.weather import compact, decode, temperatures
from staymix.schemas import BASELINE_YEAR, CHECKIN_KEY, GROUP, UPDATE_YEAR
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import parse_topic, require_no_overlap
from staymix.sources.logs import publish_log, read_log
from staymix.sources.parquet import write_table
from staymix.sources.tables import read_profile
from staymix.streaming.profile_update import start_profile_update_stream, read_changes
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run


def start_profile_chain(
    spark: SparkSession,
    bookings: str,
    weather: str,
    published: str,
    output: str,
    run: Run,
    baseline_year: int = BASELINE_YEAR,
    year: int = UPDATE_YEAR,
) -> StreamingQuery:
    """Publish the compacted weather, then build and update a profile using only the published weather log.

    Under ``output`` it writes the baseline year's ``counted`` bookings with their temperature, that year's ``profile``,
    and each micro-batch's ``changes``. A restart reruns only the interrupted step.
    """
    require_no_overlap(spark, published, weather, bookings)
    run.claim(
        spark,
        [output],
        [bookings, weather, published],
        baseline_year=baseline_year,
        year=year,
    )

    def publish_weather() -> None:
        latest_records = compact(read_log(spark, weather)).select("key", "value")
        if parse_topic(published):
            # A topic can't be overwritten, so skip records that an interrupted attempt already published.
            latest_records = latest_records.subtract(
                decode(read_log(spark, published)).select("key", "value")
            )
        publish_log(latest_records, published)

    def build_baseline() -> None:
        warm_days = temperatures(read_log(spark, published), [baseline_year]).filter(
            is_warm()
        )
        stays = prepare_stays(read_bookings(spark, bookings), [baseline_year])
        warm_stays = write_table(
            lookup_join(stays, warm_days, CHECKIN_KEY, "inner"), f"{output}/counted"
        )
        write_table(
            to_profile(warm_stays.selectExpr(*GROUP, *to_count_columns())),
            f"{output}/profile",
        )

    run.once(spark, "publish", publish_weather)
    run.once(spark, "baseline", build_baseline)
    warm_days = run.warm_days(spark, published, [year])
    baseline = read_profile(spark, f"{output}/profile")
    return start_profile_update_stream(
        spark, bookings, warm_days, baseline, f"{output}/changes", run, year
    )


def read_chain_profile(spark: SparkSession, output: str) -> DataFrame:
    """Return each group's latest row, falling back to its baseline row if the stream never ``updated`` it."""
    baseline = read_profile(spark, f"{output}/profile").selectExpr(
        "*", "-1L AS batch_id"
    )
    versions = (
        read_changes(spark, f"{output}/changes")
        .drop("batch_timestamp")
        .unionByName(baseline)
    )
    return latest_per_key(versions, GROUP, ["batch_id"]).selectExpr(
        "* EXCEPT (batch_id)", "batch_id >= 0 AS updated"
    )


def compact_publish_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return each group's combined 2016 and 2017 profile, built from the published weather."""
    replay = Replay(spark, data_dir)
    bookings, run = replay.booking_backlog(TALLY_INPUT_FIELDS)
    start_profile_chain(
        spark, bookings, replay.weather, f"{replay.work}/log", replay.output, run
    ).awaitTermination()
    return read_chain_profile(spark, replay.output)
