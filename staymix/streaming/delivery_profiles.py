"""Publish profiles per delivery, each to a ``delivery_no=<n>`` partition containing the groups it updated.

If the booking files have no ``delivery_no``, each micro-batch is treated as a delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import exprs
from staymix.functions.stays import COUNT_COLUMNS, LONG
from staymix.operators.bookings import prepare_stays
from staymix.operators.latest import latest_per_key
from staymix.operators.profiles import with_batch_timestamp
from staymix.operators.tallies import (
    LAST_POSITION_COLUMNS,
    PREAGGREGATION_KEY,
    TALLY_INPUT_FIELDS,
    apply_tallies,
    merge_tally_exprs,
    tally_exprs,
)
from staymix.schemas import (
    BASELINE_YEAR,
    GROUP,
    TIMESTAMPED_PROFILE_SCHEMA,
    UPDATE_YEAR,
)
from staymix.sources.bookings import stream_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.parquet import read_output, overwrite_partitions
from staymix.sources.scratch import cached
from staymix.streaming.journal import Journal, append_to_journal
from staymix.streaming.lots import batch_warm_lots, filter_snapshot_by_year
from staymix.streaming.profile_update import (
    get_or_create_profile_snapshot,
    open_tally_state_table,
)
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run

_KEY = ["delivery_no", *GROUP]


def start_change_feed(
    spark: SparkSession,
    bookings: str,
    weather: str,
    baseline: str,
    output: str,
    run: Run,
    year: int = UPDATE_YEAR,
) -> StreamingQuery:
    """Publish the cumulative profile of the groups updated by each delivery, starting from a baseline."""
    run.claim(spark, [output], [bookings, weather, baseline], year=year)
    warm_days = run.warm_days(spark, weather, [year])
    baseline_df = run.baseline(spark, baseline)
    state_table = open_tally_state_table(spark, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.version != batch_id and (
            journal := _write_tallies_to_journal(batch_df, warm_days, batch_id, run)
        ):
            with cached(
                _compute_cumulative_tallies(journal, state_table, batch_id)
            ) as tallies:
                _publish_profiles(tallies, baseline_df, output)
                state_table.upsert(
                    latest_per_key(tallies, GROUP, ["delivery_no"]), batch_id
                )

    stream = prepare_stays(
        stream_bookings(spark, bookings, TALLY_INPUT_FIELDS, run.max_files), [year]
    )
    return run.each_batch(stream.selectExpr(*PREAGGREGATION_KEY, "id"), process_batch)


def start_legacy_profile(
    spark: SparkSession,
    bookings: str,
    weather: str,
    output: str,
    run: Run,
    baseline_year: int = BASELINE_YEAR,
    year: int = UPDATE_YEAR,
) -> StreamingQuery:
    """Publish the baseline year's profile plus each individual delivery, using the legacy rules.

    Counts don't accumulate across deliveries, the weather isn't compacted, and streamed zero-night stays count as long.
    """
    run.claim(
        spark, [output], [bookings, weather], baseline_year=baseline_year, year=year
    )
    warm_days = run.warm_days(spark, weather, [baseline_year, year], compacted=False)
    baseline_df = get_or_create_profile_snapshot(
        spark, bookings, warm_days, baseline_year, run
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if journal := _write_tallies_to_journal(
            batch_df, filter_snapshot_by_year(warm_days, year), batch_id, run
        ):
            delivery_tallies = journal.rows.filter(
                col("delivery_no").isin(journal.touched)
            )
            _publish_profiles(
                delivery_tallies.groupBy(*_KEY).agg(*exprs(*merge_tally_exprs())),
                baseline_df,
                output,
            )

    stream = prepare_stays(
        stream_bookings(spark, bookings, TALLY_INPUT_FIELDS, run.max_files),
        [year],
        zero_nights=LONG,
    )
    return run.each_batch(stream.selectExpr(*PREAGGREGATION_KEY, "id"), process_batch)


def read_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Read the published profile rows for all deliveries."""
    return read_output(
        spark, output, f"delivery_no BIGINT, {TIMESTAMPED_PROFILE_SCHEMA}"
    )


def stream_profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 2017 bookings on top of the baseline and return the profile change feed."""
    replay = Replay(spark, data_dir)
    for bookings in replay.booking_waves(TALLY_INPUT_FIELDS):
        query = start_change_feed(
            spark, bookings, replay.weather, replay.baseline, replay.output, replay.run
        )
        query.awaitTermination()
    return read_deliveries(spark, replay.output).drop("batch_timestamp")


def stream_profile_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2016 profile plus each individual delivery of 2017 bookings, using the legacy rules."""
    replay = Replay(spark, data_dir)
    bookings, run = replay.booking_backlog(TALLY_INPUT_FIELDS)
    start_legacy_profile(
        spark, bookings, replay.weather, replay.output, run
    ).awaitTermination()
    return read_deliveries(spark, replay.output).drop("batch_timestamp")


def _write_tallies_to_journal(
    stays: DataFrame, warm_days: DataFrame, batch_id: int, run: Run
) -> Journal | None:
    with batch_warm_lots(
        stays.fillna(batch_id, "delivery_no"), warm_days
    ) as partial_counts:
        return append_to_journal(
            partial_counts.groupBy(*_KEY).agg(*exprs(*tally_exprs())),
            batch_id,
            run,
            "tallies",
        )


def _compute_cumulative_tallies(
    journal: Journal, state_table: KeyedTable, batch_id: int
) -> DataFrame:
    """Compute each group's cumulative tally per affected delivery, merging earlier ones under a null ``delivery_no``.

    For in-order deliveries, that row comes from the group's stored total, which already includes earlier micro-batches.
    """
    tallies = journal.rows
    if journal.in_order:
        batch_count_exprs = (
            f"IF(batch_id = {batch_id}, {column}, 0) AS {column}"
            for column in COUNT_COLUMNS
        )
        previous_totals = state_table.lookup(tallies).selectExpr(
            "bigint(NULL) AS delivery_no", "*"
        )
        tallies = tallies.selectExpr(
            *_KEY, *batch_count_exprs, *LAST_POSITION_COLUMNS
        ).unionByName(previous_totals)
    by_delivery = tallies.groupBy(
        *exprs(f"IF({journal.affected}, delivery_no, NULL) AS delivery_no", *GROUP)
    )
    cumulative_exprs = merge_tally_exprs(
        f"OVER (PARTITION BY {', '.join(GROUP)} ORDER BY delivery_no NULLS FIRST)"
    )
    return (
        by_delivery.agg(*exprs(*merge_tally_exprs()))
        .selectExpr(*_KEY, *cumulative_exprs)
        .filter("delivery_no IS NOT NULL")
    )


def _publish_profiles(tallies: DataFrame, baseline: DataFrame, output: str) -> None:
    overwrite_partitions(
        with_batch_timestamp(apply_tallies(tallies, baseline, _KEY)),
        output,
        "delivery_no",
    )
