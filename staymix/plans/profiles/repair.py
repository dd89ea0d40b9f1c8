"""Incrementally correct a published profile when weather revisions reclassify days as warm or cold."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import (
    MOST_POPULAR_COLUMN,
    STAY_TYPES,
    has_nonzero_count,
    most_popular_label,
    total,
)
from staymix.functions.weather import is_warm
from staymix.operators.bookings import prepare_stays
from staymix.operators.latest import latest_per_key
from staymix.operators.profiles import (
    add_up,
    count_daily_stays,
    join_warm_days,
    build_stay_profile,
)
from staymix.operators.weather import get_checkin_records, with_temperature
from staymix.schemas import (
    BASELINE_YEAR,
    CHECKIN_KEY,
    GROUP,
    PROFILE_SCHEMA,
    RECORD_ORDER,
)
from staymix.sources.bookings import read_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import table_path, table_paths


def open_published_profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a published profile. Its metadata holds the ``year`` and last ``applied`` offset per revision partition."""
    return KeyedTable(spark, path, PROFILE_SCHEMA, GROUP)


def publish_profile(
    spark: SparkSession,
    bookings: str,
    weather: str,
    table: str,
    year: int = BASELINE_YEAR,
) -> DataFrame:
    """Publish a year's profile as a table that supports incremental repair. An existing table is left unchanged."""
    require_no_overlap(spark, table, bookings, weather)
    target = open_published_profile_table(spark, table)
    if not target.exists:
        profile = build_stay_profile(
            read_bookings(spark, bookings), read_log(spark, weather), year
        )
        target.upsert(profile, year=year, applied={})
    return target.read()


def find_reclassified_days(
    log: DataFrame, revisions: DataFrame, year: int, applied_condition: str = "false"
) -> DataFrame:
    """Return days that revisions reclassify as warm (``weight`` 1) or cold (``weight`` -1).

    ``applied_condition`` is a SQL predicate matching previously applied revisions. A revision takes precedence over a
    log record with the same timestamp. Only the latest log records for revised keys are parsed.
    """
    revised = get_checkin_records(revisions, [year]).selectExpr(
        "*", "true AS revised", f"{applied_condition} AS in_force"
    )
    latest_records = latest_per_key(
        get_checkin_records(log, [year]), CHECKIN_KEY, RECORD_ORDER
    )
    originals = latest_records.join(
        revised.select(*CHECKIN_KEY).distinct(), CHECKIN_KEY, "left_semi"
    )
    records = with_temperature(
        revised.unionByName(
            originals.selectExpr("*", "false AS revised", "true AS in_force")
        )
    )
    status_expr = f"struct(timestamp, revised, log_offset, log_partition, int({is_warm()}) AS warm)"
    weight_expr = f"max({status_expr}).warm - coalesce(max(IF(in_force, {status_expr}, NULL)).warm, 0) AS weight"
    return records.groupBy(*CHECKIN_KEY).agg(*exprs(weight_expr)).filter("weight != 0")


def repair_profile(
    spark: SparkSession, bookings: str, weather: str, revisions: str, table: str
) -> DataFrame:
    """Apply new revisions to a published profile and return the changed groups' deltas and most popular stay types.

    ``bookings`` and ``weather`` must be the inputs used to build the profile. Groups left with no bookings are deleted.
    """
    target = open_published_profile_table(spark, table)
    if not target.exists:
        raise ValueError(f"no profile is published at {table}")
    year = target.notes["year"]
    applied_offsets = target.notes["applied"]
    revision_log = read_log(spark, revisions)
    end_offsets = {
        str(partition): offset
        for partition, offset in revision_log.groupBy("log_partition")
        .max("log_offset")
        .collect()
    }
    reclassified_days = find_reclassified_days(
        read_log(spark, weather),
        revision_log.filter(_within_offsets_expr(end_offsets)),
        year,
        _within_offsets_expr(applied_offsets),
    )
    deltas = add_up(
        join_warm_days(
            count_daily_stays(prepare_stays(read_bookings(spark, bookings), [year])),
            reclassified_days,
        ),
        *GROUP,
    )
    changes = materialize(_apply_deltas(deltas, target.read()), "repair")
    if end_offsets != applied_offsets:
        target.upsert(
            changes,
            delete_if=f"{total()} = 0",
            applied={**applied_offsets, **end_offsets},
        )
    delta_exprs = [
        f"int({stay_type.name}_delta) AS {stay_type.name}_delta"
        for stay_type in STAY_TYPES
    ]
    return changes.selectExpr(
        *GROUP, *delta_exprs, "old_leader", f"{MOST_POPULAR_COLUMN} AS new_leader"
    )


def profile_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the weather revisions to the 2016 profile and return the changes."""
    input_paths = table_paths(data_dir, "bookings", "weather_log")
    target_path = create_scratch_folder(spark, "published-profile")
    publish_profile(spark, *input_paths, target_path)
    return repair_profile(
        spark, *input_paths, table_path(data_dir, "weather_revisions"), target_path
    )


def _within_offsets_expr(offsets: dict[str, int]) -> str:
    """Build a SQL predicate matching records at or before the given offset for their partition."""
    cases = " ".join(
        f"WHEN {partition}L THEN log_offset <= {offset}L"
        for partition, offset in offsets.items()
    )
    return f"CASE log_partition {cases} ELSE false END" if offsets else "false"


def _apply_deltas(deltas: DataFrame, profile: DataFrame) -> DataFrame:
    renamed = deltas.filter(has_nonzero_count()).withColumnsRenamed(
        {stay_type.count: f"{stay_type.name}_delta" for stay_type in STAY_TYPES}
    )
    repaired = renamed.join(profile, GROUP, "left").selectExpr(
        *renamed.columns,
        *(
            f"coalesce({stay_type.count}, 0) + {stay_type.name}_delta AS {stay_type.count}"
            for stay_type in STAY_TYPES
        ),
        f"{MOST_POPULAR_COLUMN} AS old_leader",
    )
    return repaired.selectExpr(
        "*", f"IF({total()} > 0, {most_popular_label()}, NULL) AS {MOST_POPULAR_COLUMN}"
    )
