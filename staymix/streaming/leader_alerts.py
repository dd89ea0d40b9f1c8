"""Emit an alert for every booking that changes a group's leader (its most popular stay type)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import PRECEDING_ROWS_FRAME, exprs
from staymix.functions.stays import (
    COUNT_COLUMNS,
    COUNTS_DDL,
    lookup_by_label,
    count_by_type,
)
from staymix.operators.bookings import prepare_stays
from staymix.operators.latest import latest_per_key
from staymix.operators.running import (
    BLOCK,
    UNSPLIT_BLOCK_ID,
    before,
    split_hot_groups,
    with_running_aggregates,
)
from staymix.operators.skew import find_hot_keys, lookup_join
from staymix.operators.tallies import (
    TALLY_INPUT_FIELDS,
    join_baseline,
    holding_leader,
    merge_tally_exprs,
    tally_exprs,
)
from staymix.schemas import BOOKING_ORDER, CHECKIN_KEY, GROUP, GROUP_DDL, UPDATE_YEAR
from staymix.sources.bookings import stream_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.scratch import cached, materialize
from staymix.streaming.journal import append_to_journal
from staymix.streaming.lots import with_their_weather
from staymix.streaming.replay import Replay
from staymix.streaming.run import Run

_STAY_COLUMNS = [*GROUP, *BOOKING_ORDER, "stay_type"]
_KEY = ["delivery_no", *GROUP, "change_no"]
_UPDATED_SEED_EXPRS = [
    f"seed_{column} + {column} AS seed_{column}" for column in COUNT_COLUMNS
]
_SCHEMA = (
    f"{GROUP_DDL}, change_no INT, id BIGINT, old_leader STRING, new_leader STRING, new_leader_cnt BIGINT, "
    "delivery_no BIGINT"
)
# Per-group state: streamed counts (excluding the baseline), the current leader and the number of leader changes.
_STATE_SCHEMA = f"{GROUP_DDL}, {COUNTS_DDL}, leader STRING, change_cnt INT"


def detect_leader_changes(stays: DataFrame, opening_state: DataFrame) -> DataFrame:
    """Return the leader changes caused by ``stays``, starting from each group's seed values and ``earlier_changes``.

    Skewed groups are split into blocks. Each block's opening counts and leader are derived from the tallies of the
    preceding blocks, so all blocks can be processed in parallel.
    """
    hot_keys = find_hot_keys(stays, GROUP)
    booking_counts = split_hot_groups(
        stays.groupBy(*_STAY_COLUMNS).agg(*exprs("count(*) AS booking_cnt")),
        GROUP,
        BOOKING_ORDER,
        hot_keys,
    )
    if hot_keys:
        block_keys = [*GROUP, BLOCK]
        transitions = materialize(
            _find_leader_transitions(
                booking_counts.join(
                    _compute_block_opening_state(booking_counts, opening_state),
                    block_keys,
                ),
                block_keys,
            ),
            "overtakes",
        )
    else:
        transitions = _find_leader_transitions(
            booking_counts.join(opening_state, GROUP), GROUP
        )
    numbered = with_running_aggregates(
        transitions, GROUP, BOOKING_ORDER, recent_changes=before("sum", "1")
    )
    change_no_expr = (
        "int(earlier_changes + coalesce(recent_changes, 0) + 1) AS change_no"
    )
    return numbered.selectExpr(
        *GROUP,
        change_no_expr,
        "id",
        "old_leader",
        "new_leader",
        "new_leader_cnt",
        "delivery_no",
    )


def start_leader_alerts(
    spark: SparkSession,
    bookings: str,
    weather: str,
    baseline: str,
    table: str,
    run: Run,
    year: int = UPDATE_YEAR,
) -> StreamingQuery:
    """Start a query that appends alerts to ``table`` as deliveries arrive.

    Bookings are applied in ``id`` order, so a delivery's alerts are recomputed if more of its files arrive later.
    """
    run.claim(spark, [table], [bookings, weather, baseline], year=year)
    warm_days = run.warm_days(spark, weather, [year])
    baseline_profile = run.baseline(spark, baseline)
    alerts_table = KeyedTable(spark, table, _SCHEMA, _KEY)
    state_table = KeyedTable(spark, f"{run.checkpoint}/standings", _STATE_SCHEMA, GROUP)

    def process_batch(stays: DataFrame, batch_id: int) -> None:
        if state_table.version == batch_id:
            return
        with with_their_weather(stays, warm_days) as (stays, batch_warm_days):
            warm_stays = lookup_join(
                stays, batch_warm_days, CHECKIN_KEY, "left_semi"
            ).selectExpr(*_STAY_COLUMNS)
            if not (journal := append_to_journal(warm_stays, batch_id, run, "stays")):
                return
        affected_stays = journal.rows.filter(journal.affected)
        stale_alerts = alerts_table.before(batch_id).between(min(journal.touched))
        with cached(
            _compute_opening_state(
                affected_stays, stale_alerts, state_table, baseline_profile, batch_id
            )
        ) as opening_state:
            with cached(
                detect_leader_changes(
                    affected_stays, opening_state.drop(*COUNT_COLUMNS)
                )
            ) as changes:
                alerts_table.replace(stale_alerts, changes, batch_id)
                state_table.upsert(
                    _compute_closing_state(opening_state, changes), batch_id
                )

    stream = prepare_stays(
        stream_bookings(spark, bookings, TALLY_INPUT_FIELDS, run.max_files), [year]
    )
    return run.each_batch(stream.selectExpr(*_STAY_COLUMNS, "srch_ci"), process_batch)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Read the alerts for all deliveries."""
    return KeyedTable(spark, table, _SCHEMA, _KEY).read()


def stream_leader_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 2017 bookings on top of the baseline profile and return every leader change."""
    replay = Replay(spark, data_dir)
    for bookings_path in replay.booking_waves(TALLY_INPUT_FIELDS):
        query = start_leader_alerts(
            spark,
            bookings_path,
            replay.weather,
            replay.baseline,
            replay.output,
            replay.run,
        )
        query.awaitTermination()
    return read_alerts(spark, replay.output).drop("delivery_no")


def _compute_opening_state(
    stays: DataFrame,
    stale_alerts: DataFrame,
    state_table: KeyedTable,
    baseline: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Return each group's state before the affected deliveries, along with its updated streamed counts.

    Both are derived from the stored state. The deliveries in ``stays`` and ``stale_alerts`` are rolled back, so
    earlier deliveries don't need to be read.
    """
    previous_count_exprs = count_by_type(f"batch_id < {batch_id}", "filed_")
    new_count_exprs = count_by_type(f"batch_id = {batch_id}", "added_")
    groups = (
        stays.groupBy(*GROUP)
        .agg(*exprs(*previous_count_exprs, *new_count_exprs))
        .join(state_table.lookup(stays), GROUP, "left")
    )
    first_stale_alerts = stale_alerts.groupBy(*GROUP).agg(
        *exprs("min(struct(change_no, old_leader)) AS undone")
    )
    seeded = join_baseline(groups.fillna(0, COUNT_COLUMNS), baseline).join(
        first_stale_alerts, GROUP, "left"
    )
    return seeded.selectExpr(
        *GROUP,
        *(
            f"seed_{column} + {column} - filed_{column} AS seed_{column}"
            for column in COUNT_COLUMNS
        ),
        "coalesce(undone.old_leader, leader, seed_leader) AS seed_leader",
        "coalesce(undone.change_no - 1, change_cnt, 0) AS earlier_changes",
        *(f"{column} + added_{column} AS {column}" for column in COUNT_COLUMNS),
    )


def _compute_closing_state(opening_state: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each group's state after applying its leader changes."""
    latest_changes = latest_per_key(
        changes.select(*GROUP, "change_no", "new_leader"), GROUP, ["change_no"]
    )
    leader_exprs = [
        "coalesce(new_leader, seed_leader) AS leader",
        "coalesce(change_no, earlier_changes) AS change_cnt",
    ]
    return opening_state.join(latest_changes, GROUP, "left").selectExpr(
        *GROUP, *COUNT_COLUMNS, *leader_exprs
    )


def _compute_block_opening_state(
    booking_counts: DataFrame, opening_state: DataFrame
) -> DataFrame:
    """Return each group's state at the start of each of its blocks."""
    block_tallies = (
        booking_counts.filter(f"{BLOCK} != {UNSPLIT_BLOCK_ID}")
        .groupBy(*GROUP, BLOCK)
        .agg(*exprs(*tally_exprs()))
    )
    preceding_tally_exprs = merge_tally_exprs(
        f"OVER (PARTITION BY {', '.join(GROUP)} ORDER BY {BLOCK} {PRECEDING_ROWS_FRAME})"
    )
    seeded = (
        block_tallies.selectExpr(*GROUP, BLOCK, *preceding_tally_exprs)
        .fillna(0, COUNT_COLUMNS)
        .join(opening_state, GROUP)
    )
    block_state = seeded.selectExpr(
        *GROUP,
        BLOCK,
        *_UPDATED_SEED_EXPRS,
        f"{holding_leader()} AS seed_leader",
        "earlier_changes",
    )
    return block_state.unionByName(
        opening_state.selectExpr("*", f"{UNSPLIT_BLOCK_ID} AS {BLOCK}")
    )


def _find_leader_transitions(
    seeded_counts: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Return the rows where the leader changes. Ties go to the stay type that reached the highest count first."""
    preceding_window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(BOOKING_ORDER)} {PRECEDING_ROWS_FRAME})"
    own_count_expr = lookup_by_label(
        "stay_type",
        lambda stay_type: f"seed_{stay_type.count} + coalesce(sum(IF(stay_type = '{stay_type.label}', booking_cnt, 0)) {preceding_window}, 0)",
    )
    running_best_expr = f"min(struct(-(own_count + booking_cnt) AS deficit, delivery_no, id, stay_type)) {preceding_window}"
    seed_count_expr = lookup_by_label(
        "seed_leader", lambda stay_type: f"seed_{stay_type.count}"
    )
    running_counts = seeded_counts.selectExpr(
        "*", f"{own_count_expr} AS own_count"
    ).selectExpr("*", f"{running_best_expr} AS best")
    with_previous_leader = running_counts.selectExpr(
        "*",
        f"greatest(-best.deficit, {seed_count_expr}) AS leader_count",
        f"IF(-best.deficit > {seed_count_expr}, best.stay_type, seed_leader) AS old_leader",
    )
    return with_previous_leader.filter(
        "stay_type != old_leader AND own_count + booking_cnt > leader_count"
    ).selectExpr(
        *partition_keys,
        *BOOKING_ORDER,
        "earlier_changes",
        "old_leader",
        "stay_type AS new_leader",
        "greatest(own_count, leader_count) + 1 AS new_leader_cnt",
    )
