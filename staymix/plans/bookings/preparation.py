"""Convert raw booking files into a table that downstream jobs can use without reparsing dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.operators.bookings import prepare_stays
from staymix.schemas import BOTH_YEARS, STAY_FIELDS
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.parquet import write_table
from staymix.sources.scratch import create_scratch_folder
from staymix.sources.tables import export_bookings_to_avro

FIELDS = ["id", *STAY_FIELDS]


def prepare_bookings(
    spark: SparkSession, bookings: str, output: str, years: Sequence[int] = BOTH_YEARS
) -> DataFrame:
    """Write bookings in ``years`` with children flag, nights, weather key and stay type, partitioned by check-in year.

    Rows without a parseable check-in date are dropped and duplicates are kept. No shuffle or sort is performed.
    """
    require_no_overlap(spark, output, bookings)
    stays = prepare_stays(read_bookings(spark, bookings, FIELDS), years)
    prepared = stays.selectExpr(
        "* EXCEPT (checkin_date)", "year(checkin_date) AS checkin_year"
    )
    return write_table(prepared, output, "checkin_year", open_files=len(years or ()))


def bookings_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and return the 2016 and 2017 bookings."""
    return prepare_bookings(
        spark,
        export_bookings_to_avro(spark, data_dir, FIELDS),
        create_scratch_folder(spark, "prepared"),
    )
