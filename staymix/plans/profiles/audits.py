"""Audit stored profiles and measure discrepancies caused by the legacy rules."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import (
    COUNT_COLUMNS,
    ERRONEOUS,
    MOST_POPULAR_COLUMN,
    LONG,
    lookup_by_label,
    argmax_label,
    is_stay_type_label,
    most_popular_label,
    total,
)
from staymix.operators.bookings import filter_by_checkin_year, prepare_stays
from staymix.operators.tallies import (
    holding_leader,
    tally_exprs,
    preaggregate_warm_stays,
    with_empty_baseline,
)
from staymix.operators.weather import get_checkin_records, warm_days, with_verdict
from staymix.schemas import BASELINE_YEAR, CHECKIN_KEY, GROUP, UPDATE_YEAR
from staymix.sources.tables import read_profile, read_tables, table_path


def find_invalid_profile_rows(profile: DataFrame) -> DataFrame:
    """Return rows that would corrupt an update, with the first failed check and recomputed most popular stay type."""
    error_expr = f"""CASE
        WHEN {" OR ".join(f"{column} IS NULL OR {column} < 0" for column in COUNT_COLUMNS)} THEN 'bad_count'
        WHEN NOT {is_stay_type_label(MOST_POPULAR_COLUMN)} THEN 'unknown_leader'
        WHEN {lookup_by_label(MOST_POPULAR_COLUMN, lambda stay_type: stay_type.count)} < greatest({", ".join(COUNT_COLUMNS)}) THEN 'stale_leader'
    END"""
    invalid_rows = (
        profile.selectExpr("*", f"{error_expr} AS fault")
        .filter("fault IS NOT NULL")
        .fillna(0, COUNT_COLUMNS)
    )
    return invalid_rows.selectExpr(
        *GROUP,
        "fault",
        f"{MOST_POPULAR_COLUMN} AS stored_leader",
        f"{most_popular_label()} AS true_leader",
    )


def measure_duplicate_inflation(
    bookings: DataFrame, log: DataFrame, year: int = BASELINE_YEAR
) -> DataFrame:
    """Count each hotel's matches against the uncompacted log, split into valid, stale and duplicate matches.

    Booking counts are multiplied by record counts to avoid the join fan-out.
    """
    by_checkin = with_verdict(get_checkin_records(log, [year])).groupBy(*CHECKIN_KEY)
    weather_stats = by_checkin.agg(
        *exprs(
            "count_if(verdict.warm) AS warm_records", "max(verdict).warm AS warm_now"
        )
    )
    daily_counts = (
        filter_by_checkin_year(bookings, [year])
        .groupBy(*CHECKIN_KEY)
        .agg(*exprs("count(*) AS booking_cnt"))
    )
    matched = daily_counts.join(weather_stats.filter("warm_records > 0"), CHECKIN_KEY)
    return matched.groupBy("hotel_id").agg(
        *exprs(
            "sum(booking_cnt * warm_records) AS raw_cnt",
            "sum(IF(warm_now, booking_cnt, 0)) AS compacted_cnt",
            "sum(IF(warm_now, 0, booking_cnt)) AS stale_cnt",
            "sum(booking_cnt * (warm_records - 1)) AS duplicate_cnt",
        )
    )


def find_rule_mismatches(
    bookings: DataFrame, log: DataFrame, year: int = UPDATE_YEAR
) -> DataFrame:
    """Return groups whose most popular stay type differs between the batch and legacy streaming rules.

    The streaming rules count zero nights as a long stay and keep the current most popular type on a tie. One
    aggregation serves both: reassigning its zero-night stays to 'Erroneous' gives the batch counts.
    """
    stays = prepare_stays(bookings, [year], zero_nights=LONG)
    partial_counts = preaggregate_warm_stays(
        stays, warm_days(log, [year]), "durationOfStay <=> 0 AS zero_nights"
    )
    counts = partial_counts.groupBy(*GROUP).agg(
        *exprs(*tally_exprs(), "sum(IF(zero_nights, booking_cnt, 0)) AS zero_night_cnt")
    )
    adjustments = {ERRONEOUS: " + zero_night_cnt", LONG: " - zero_night_cnt"}
    comparison = with_empty_baseline(counts).selectExpr(
        *GROUP,
        f"{argmax_label(lambda stay_type: stay_type.count + adjustments.get(stay_type, ''))} AS batch_leader",
        f"{holding_leader()} AS stream_leader",
        f"{total()} AS booking_cnt",
        "zero_night_cnt",
    )
    return comparison.filter("batch_leader != stream_leader")


def baseline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rows in the baseline profile."""
    return find_invalid_profile_rows(
        read_profile(spark, table_path(data_dir, "profile_baseline"))
    )


def profile_duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each hotel's 2016 profile overcounts without log compaction."""
    return measure_duplicate_inflation(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )


def profile_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups whose most popular stay type for 2017 differs between the batch and streaming rules."""
    return find_rule_mismatches(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )
