"""Distinct guest counts from stored HyperLogLog sketches, merged across hotels and years without rereading bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.dates import parse_date
from staymix.operators.bookings import filter_by_checkin_year
from staymix.schemas import BOTH_YEARS
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.parquet import read_output, overwrite_partitions
from staymix.sources.scratch import create_scratch_folder
from staymix.sources.tables import table_path

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
_SCHEMA = "hotel_id BIGINT, checkin_year INT, booking_cnt BIGINT, guests BINARY"


def sketch_guests(
    spark: SparkSession, bookings: str, sketches: str, years: Sequence[int] = BOTH_YEARS
) -> DataFrame:
    """Write a guest sketch per hotel and year, preserving other years' partitions, and return all estimates."""
    require_no_overlap(spark, sketches, bookings)
    bookings_df = filter_by_checkin_year(
        read_bookings(spark, bookings, ["hotel_id", "srch_ci", "user_id"]).dropna(),
        years,
    )
    grouped_bookings = bookings_df.groupBy(
        *exprs("hotel_id", f"year({parse_date('srch_ci')}) AS checkin_year")
    )
    sketches_df = grouped_bookings.agg(
        *exprs(
            "count(*) AS booking_cnt",
            f"hll_sketch_agg(user_id, {_HLL_LG_CONFIG_K}) AS guests",
        )
    )
    overwrite_partitions(sketches_df, sketches, "checkin_year")
    return estimate_distinct_guests(spark, sketches)


def estimate_distinct_guests(spark: SparkSession, sketches: str) -> DataFrame:
    """Return booking counts and guest estimates per hotel and year. A null marks the total over that dimension."""
    cube = read_output(spark, sketches, _SCHEMA).cube("hotel_id", "checkin_year")
    return cube.agg(
        *exprs(
            "sum(booking_cnt) AS booking_cnt",
            "hll_sketch_estimate(hll_union_agg(guests)) AS guest_estimate",
        )
    )


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests for 2016 and 2017, per hotel and year and in total."""
    return sketch_guests(
        spark, table_path(data_dir, "bookings"), create_scratch_folder(spark, "guests")
    )
