"""Build stay profiles from scratch: for one year, as of a point in time, or for all years at once."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staymix.functions.dates import parse_date
from staymix.operators.profiles import (
    build_stay_profile,
    to_profile,
    count_warm_day_stays,
)
from staymix.schemas import BASELINE_YEAR, GROUP, PROFILE_SCHEMA, STAY_FIELDS
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import read_output, write_table
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import export_bookings_to_avro, table_path, table_paths

DEFAULT_CUTOFF = datetime(2016, 10, 2, tzinfo=timezone.utc)


def build_profile(
    spark: SparkSession,
    bookings: str,
    weather: str,
    output: str,
    year: int = BASELINE_YEAR,
    compacted: bool = True,
) -> DataFrame:
    """Write a year's profile as a baseline table for later updates.

    If ``compacted`` is false, a booking counts once per warm record for its check-in day, including superseded ones.
    """
    require_no_overlap(spark, output, bookings, weather)
    return write_table(
        build_stay_profile(
            read_bookings(spark, bookings), read_log(spark, weather), year, compacted
        ),
        output,
    )


def profile_at(
    spark: SparkSession,
    bookings: str,
    weather: str,
    cutoff: datetime,
    year: int = BASELINE_YEAR,
) -> DataFrame:
    """Build a year's profile from the bookings and weather known at ``cutoff``. A naive cutoff is treated as UTC."""
    cutoff_ts = lit(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=timezone.utc))
    bookings_as_of = read_bookings(
        spark, bookings, [*STAY_FIELDS, "arrived_at"]
    ).filter(col("arrived_at") <= cutoff_ts)
    return build_stay_profile(
        bookings_as_of,
        read_log(spark, weather).filter(col("timestamp") <= cutoff_ts),
        year,
    )


def build_profile_as_of(
    spark: SparkSession,
    bookings: str,
    weather: str,
    output: str,
    cutoff: datetime,
    year: int = BASELINE_YEAR,
) -> DataFrame:
    """Write a point-in-time snapshot of a year's profile as of ``cutoff``."""
    require_no_overlap(spark, output, bookings, weather)
    return write_table(profile_at(spark, bookings, weather, cutoff, year), output)


def backfill_profiles(
    spark: SparkSession,
    bookings: str,
    weather: str,
    output: str,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build profiles for the given years (default: all) in one pass and write them partitioned by check-in year.

    When ``years`` is given, each year's partition is overwritten, even by an empty result. Others are left untouched.
    """
    require_no_overlap(spark, output, bookings, weather)
    counts = count_warm_day_stays(
        read_bookings(spark, bookings), read_log(spark, weather), years
    )
    counts_with_year = counts.selectExpr(
        "*", f"year({parse_date('srch_ci')}) AS checkin_year"
    )
    profiles = to_profile(counts_with_year, ["checkin_year", *GROUP])
    if not years:
        return write_table(profiles, output, "checkin_year")
    materialized = materialize(profiles, "profiles")
    for year in years:
        write_table(
            materialized.filter(f"checkin_year = {year}").drop("checkin_year"),
            f"{output}/checkin_year={year}",
        )
    return read_output(spark, output, f"checkin_year INT, {PROFILE_SCHEMA}")


def yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2016 profile: warm-day check-ins by length of stay for each hotel, with and without children."""
    bookings_path = export_bookings_to_avro(spark, data_dir, STAY_FIELDS)
    return build_profile(
        spark,
        bookings_path,
        table_path(data_dir, "weather_log"),
        create_scratch_folder(spark, "profile"),
    )


def profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2016 profile as of 2016-10-02 00:00 UTC."""
    return profile_at(
        spark, *table_paths(data_dir, "bookings", "weather_log"), DEFAULT_CUTOFF
    )


def profile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the profiles for all check-in years."""
    output = create_scratch_folder(spark, "backfill")
    return backfill_profiles(
        spark, *table_paths(data_dir, "bookings", "weather_log"), output
    )
