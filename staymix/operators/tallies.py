"""Incremental profile updates. A group's most popular stay type changes only when another strictly exceeds its count.

The rule is defined per booking, but does not require sorting. Only the previous most popular type and the types with
new bookings are candidates. The highest final count wins, and ties go to the type that reached that count first, i.e.
the one whose last booking came earliest. A partial aggregate (a *tally*) is therefore sufficient: per type, the number
of new bookings and the position of the last one. Tallies merge by sum and max, across tasks and micro-batches, in any
order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymix.functions import exprs, named_exprs
from staymix.functions.stays import (
    COUNT_COLUMNS,
    COUNTS_DDL,
    ERRONEOUS,
    MOST_POPULAR_COLUMN,
    STAY_TYPES,
    TIE_BREAK_ORDER,
    count_by_type,
    is_stay_type_label,
)
from staymix.schemas import (
    BOOKING_FIELD_TYPES,
    BOOKING_ORDER,
    CHECKIN_KEY,
    GROUP,
    STAY_FIELDS,
    to_ddl,
)

TALLY_INPUT_FIELDS = [*STAY_FIELDS, *BOOKING_ORDER]
PREAGGREGATION_KEY = [*CHECKIN_KEY, "withChildren", "stay_type", "delivery_no"]
LAST_POSITION_COLUMNS = [f"last_{stay_type.name}" for stay_type in STAY_TYPES]
TALLY_COLUMNS = [*COUNT_COLUMNS, *LAST_POSITION_COLUMNS]


def preaggregate_stays(stays: DataFrame, *columns: str) -> DataFrame:
    """Pre-aggregate stays by ``PREAGGREGATION_KEY`` and any additional ``columns``.

    Each row holds a ``booking_cnt`` and the ``id`` of its last booking, which reduces the input to the weather join.
    """
    return stays.groupBy(*exprs(*PREAGGREGATION_KEY, *columns)).agg(
        *exprs("count(*) AS booking_cnt", "max(id) AS id")
    )


def preaggregate_warm_stays(
    stays: DataFrame, warm: DataFrame, *columns: str
) -> DataFrame:
    """Pre-aggregate stays and return weighted booking counts for check-ins on warm days."""
    return weigh_lots(preaggregate_stays(stays, *columns), warm)


def weigh_lots(lots: DataFrame, warm: DataFrame) -> DataFrame:
    """Inner join pre-aggregated stays to warm days and multiply ``booking_cnt`` by each day's weight."""
    return lots.join(warm, CHECKIN_KEY).selectExpr(
        "* EXCEPT (booking_cnt)", "booking_cnt * weight AS booking_cnt"
    )


def tally_exprs(order_columns: Sequence[str] = BOOKING_ORDER) -> list[str]:
    """Build aggregate expressions for the booking count and last booking position of each stay type."""
    position_expr = f"struct({', '.join(order_columns)})"
    last_position_exprs = [
        f"max(IF(stay_type = '{stay_type.label}', {position_expr}, NULL)) AS last_{stay_type.name}"
        for stay_type in STAY_TYPES
    ]
    return [*count_by_type(weight="booking_cnt"), *last_position_exprs]


def tally_ddl(order_columns: Sequence[str] = BOOKING_ORDER) -> str:
    """Return the tally schema as a DDL string."""
    return ", ".join(
        [
            COUNTS_DDL,
            *(
                f"{position_col} STRUCT<{to_ddl(BOOKING_FIELD_TYPES, order_columns)}>"
                for position_col in LAST_POSITION_COLUMNS
            ),
        ]
    )


def merge_tally_exprs(over_clause: str = "") -> list[str]:
    """Build aggregate expressions that merge tallies, or window expressions if an ``OVER`` clause is given."""
    sum_exprs = [
        f"sum({count_col}) {over_clause} AS {count_col}" for count_col in COUNT_COLUMNS
    ]
    return [
        *sum_exprs,
        *(
            f"max({position_col}) {over_clause} AS {position_col}"
            for position_col in LAST_POSITION_COLUMNS
        ),
    ]


def join_baseline(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add each group's baseline counts as ``seed_<count>`` and its baseline most popular type as ``seed_leader``.

    Missing counts default to 0, and a ``seed_leader`` that does not exactly match a stay type label becomes
    'Erroneous'. The baseline grows with the number of hotels, so broadcasting is left to Spark's size threshold.
    """
    seed_df = baseline.withColumnsRenamed(
        {
            **{count_col: f"seed_{count_col}" for count_col in COUNT_COLUMNS},
            MOST_POPULAR_COLUMN: "seed_leader",
        }
    )
    count_exprs = {
        f"seed_{count_col}": f"coalesce(seed_{count_col}, 0L)"
        for count_col in COUNT_COLUMNS
    }
    leader_expr = (
        f"IF({is_stay_type_label('seed_leader')}, seed_leader, '{ERRONEOUS.label}')"
    )
    return df.join(seed_df, GROUP, "left").withColumns(
        named_exprs(**count_exprs, seed_leader=leader_expr)
    )


def with_empty_baseline(df: DataFrame) -> DataFrame:
    """Add default baseline columns: zero counts and 'Erroneous' as ``seed_leader``."""
    return df.selectExpr(
        "*",
        *(f"0L AS seed_{count_col}" for count_col in COUNT_COLUMNS),
        f"'{ERRONEOUS.label}' AS seed_leader",
    )


def holding_leader() -> str:
    """Build the SQL expression for the most popular stay type after applying a row's tally to its baseline.

    Bookings without ``delivery_no`` and ``id`` all share one position. Ties then go to ``seed_leader`` if it is among
    the tied types, and otherwise follow ``TIE_BREAK_ORDER``.
    """
    candidate_exprs = (
        f"""IF({stay_type.count} > 0 OR seed_leader = '{stay_type.label}', struct(
            -(seed_{stay_type.count} + {stay_type.count}) AS deficit, last_{stay_type.name} AS reached_at,
            seed_leader != '{stay_type.label}' AS challenger, {rank} AS tie_rank, '{stay_type.label}' AS label), NULL)"""
        for rank, stay_type in enumerate(TIE_BREAK_ORDER)
    )
    return f"least({', '.join(candidate_exprs)}).label"


def apply_tallies(
    tallies: DataFrame, baseline: DataFrame, keys: Sequence[str] = GROUP
) -> DataFrame:
    """Return one updated profile row per tally, keyed by ``keys``. Groups present only in the baseline are omitted."""
    count_exprs = [
        f"int(seed_{count_col} + {count_col}) AS {count_col}"
        for count_col in COUNT_COLUMNS
    ]
    return join_baseline(tallies, baseline).selectExpr(
        *keys, *count_exprs, f"{holding_leader()} AS {MOST_POPULAR_COLUMN}"
    )
