"""Add a year's bookings to a stored profile in one batch."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import ERRONEOUS, LONG
from staymix.operators.bookings import prepare_stays
from staymix.operators.profiles import with_batch_timestamp
from staymix.operators.tallies import (
    TALLY_INPUT_FIELDS,
    apply_tallies,
    tally_exprs,
    preaggregate_warm_stays,
)
from staymix.operators.weather import warm_days
from staymix.schemas import GROUP, UPDATE_YEAR
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import write_table
from staymix.sources.scratch import create_scratch_folder
from staymix.sources.tables import read_profile, table_paths


def build_updated_profile(
    bookings: DataFrame,
    log: DataFrame,
    baseline: DataFrame,
    year: int = UPDATE_YEAR,
    legacy_rules: bool = False,
) -> DataFrame:
    """Add baseline counts to the groups with new bookings. The top stay type changes only when strictly overtaken.

    With ``legacy_rules``, the log isn't compacted and zero-night stays are classified as long stays.
    """
    stays = prepare_stays(bookings, [year], LONG if legacy_rules else ERRONEOUS)
    preaggregated = preaggregate_warm_stays(
        stays, warm_days(log, [year], compacted=not legacy_rules)
    )
    return apply_tallies(
        preaggregated.groupBy(*GROUP).agg(*exprs(*tally_exprs())), baseline
    )


def update_profile(
    spark: SparkSession,
    bookings: str,
    weather: str,
    baseline: str,
    output: str,
    year: int = UPDATE_YEAR,
    legacy_rules: bool = False,
) -> DataFrame:
    """Write the profile rows changed by a year's bookings, with the run's processing timestamp."""
    require_no_overlap(spark, output, bookings, weather, baseline)
    bookings_df = read_bookings(spark, bookings, TALLY_INPUT_FIELDS)
    profile = build_updated_profile(
        bookings_df,
        read_log(spark, weather),
        read_profile(spark, baseline),
        year,
        legacy_rules,
    )
    return write_table(with_batch_timestamp(profile), output)


def profile_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the baseline profile with the 2017 bookings."""
    input_paths = table_paths(data_dir, "bookings", "weather_log", "profile_baseline")
    return update_profile(
        spark, *input_paths, create_scratch_folder(spark, "update")
    ).drop("batch_timestamp")
