"""The main job: build a baseline year's profile, update it from the next year's bookings, and write every change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import exprs
from staymix.operators.bookings import prepare_stays
from staymix.operators.latest import latest_per_key
from staymix.operators.profiles import build_warm_day_profile, with_batch_timestamp
from staymix.operators.tallies import (
    PREAGGREGATION_KEY,
    TALLY_INPUT_FIELDS,
    apply_tallies,
    merge_tally_exprs,
    tally_exprs,
    tally_ddl,
)
from staymix.schemas import (
    BASELINE_YEAR,
    GROUP,
    GROUP_DDL,
    TIMESTAMPED_PROFILE_SCHEMA,
    UPDATE_YEAR,
)
from staymix.sources.bookings import read_bookings, stream_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.parquet import read_output, write_batch
from staymix.sources.scratch import cached
from staymix.streaming.lots import batch_warm_lots, filter_snapshot_by_year
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run


def open_tally_state_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Open the job's state table, which holds one tally per group."""
    return KeyedTable(
        spark, f"{run.checkpoint}/tallies", f"{GROUP_DDL}, {tally_ddl()}", GROUP
    )


def get_or_create_profile_snapshot(
    spark: SparkSession, bookings: str, warm_days: DataFrame, year: int, run: Run
) -> DataFrame:
    """Return a snapshot of the year's profile, built on the job's first run and reused on restart."""
    return run.frozen(
        spark,
        "baseline",
        lambda: build_warm_day_profile(
            read_bookings(spark, bookings),
            filter_snapshot_by_year(warm_days, year),
            year,
        ),
    )


def start_profile_update_stream(
    spark: SparkSession,
    bookings: str,
    warm_days: DataFrame,
    baseline: DataFrame,
    output: str,
    run: Run,
    year: int = UPDATE_YEAR,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream a year's bookings on top of a baseline and write each micro-batch's changed profile rows with a timestamp.

    Each micro-batch is pre-aggregated, joined to the weather for its check-in months, then reduced to per-group tallies
    and merged into the state. The baseline is joined last, so it is added exactly once.
    """
    warm_days, state_table = filter_snapshot_by_year(
        warm_days, year
    ), open_tally_state_table(spark, run)

    def process_batch(stays: DataFrame, batch_id: int) -> None:
        if state_table.version != batch_id:
            with batch_warm_lots(stays, warm_days) as preaggregated, cached(
                preaggregated.groupBy(*GROUP).agg(*exprs(*tally_exprs()))
            ) as batch_tallies:
                state_table.merge(
                    batch_tallies,
                    lambda df: df.groupBy(*GROUP).agg(*exprs(*merge_tally_exprs())),
                    batch_id,
                )
        changes = with_batch_timestamp(
            apply_tallies(state_table.read_last_upsert(), baseline)
        )
        write_batch(
            (
                changes.repartition(files_per_batch, "hotel_id")
                if files_per_batch
                else changes
            ),
            batch_id,
            output,
        )

    stays = prepare_stays(
        stream_bookings(spark, bookings, TALLY_INPUT_FIELDS, run.max_files), [year]
    )
    return run.each_batch(stays.selectExpr(*PREAGGREGATION_KEY, "id"), process_batch)


def start_profile_update(
    spark: SparkSession,
    bookings: str,
    weather: str,
    output: str,
    run: Run,
    baseline_year: int = BASELINE_YEAR,
    year: int = UPDATE_YEAR,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Update a profile incrementally, writing each micro-batch's changed groups to ``<output>/batch_id=<n>``.

    The bookings directory is read in batch for ``baseline_year`` on the first run, and as a stream for ``year``. Both
    years use the same weather snapshot. Without ``files_per_batch``, each task writes its own file.
    """
    run.claim(
        spark, [output], [bookings, weather], baseline_year=baseline_year, year=year
    )
    warm_days = run.warm_days(spark, weather, [baseline_year, year])
    baseline = get_or_create_profile_snapshot(
        spark, bookings, warm_days, baseline_year, run
    )
    return start_profile_update_stream(
        spark, bookings, warm_days, baseline, output, run, year, files_per_batch
    )


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read all profile changes, each with its ``batch_id``."""
    return read_output(spark, output, f"{TIMESTAMPED_PROFILE_SCHEMA}, batch_id BIGINT")


def read_current_profile(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts and leader for each group."""
    return latest_per_key(
        read_changes(spark, output).drop("batch_timestamp"), GROUP, ["batch_id"]
    ).drop("batch_id")


def stream_profile_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 2017 bookings on top of the 2016 profile and return the updated profile."""
    replay = Replay(spark, data_dir)
    bookings_path, run = replay.booking_backlog(TALLY_INPUT_FIELDS)
    start_profile_update(
        spark, bookings_path, replay.weather, replay.output, run
    ).awaitTermination()
    return read_current_profile(spark, replay.output)
