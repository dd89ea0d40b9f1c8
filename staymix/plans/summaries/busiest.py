"""Heavy hitters: the hotels and check-in days with a disproportionate share of bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staymix.functions import exprs
from staymix.schemas import CHECKIN_KEY
from staymix.sources.tables import read_table


def find_heavy_hitters(
    bookings: DataFrame, share_denominator: int = 10_000
) -> DataFrame:
    """Find hotels (null ``srch_ci``) and (hotel, raw check-in) pairs with at least ``1 / share_denominator`` of rows.

    Map-side aggregation makes the most frequent keys the cheapest per row to shuffle, and the counts are exact.
    """
    checkins = bookings.select(*CHECKIN_KEY).dropna()
    counts = checkins.groupingSets([CHECKIN_KEY, ["hotel_id"]], *CHECKIN_KEY).agg(
        *exprs("count(*) AS booking_estimate")
    )
    min_count = checkins.selectExpr(
        f"(count(*) + {share_denominator - 1}) DIV {share_denominator}"
    ).scalar()
    return counts.filter(col("booking_estimate") >= min_count)


def approx_busiest_hotel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotels and hotel days with at least 0.01% of the bookings."""
    return find_heavy_hitters(read_table(spark, data_dir, "bookings"))
