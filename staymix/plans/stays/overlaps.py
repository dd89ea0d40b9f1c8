"""Detect overlapping stays for the same guest: double bookings that a profile counts twice."""

from pyspark.sql import DataFrame, SparkSession

from staymix.operators.bookings import proper_stays
from staymix.operators.running import before, split_hot_groups, with_running_aggregates
from staymix.operators.skew import find_hot_keys
from staymix.sources.tables import read_table

_GUEST_KEY = ["user_id"]
_ORDER = ["checkin_date", "id"]


def find_overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Find current stays that start during a guest's earlier stay, paired with the earlier stay that ends last.

    Using a running maximum avoids a self-join, and hot keys such as agencies aren't sorted in a single task.
    """
    stays = proper_stays(bookings, "user_id").filter("user_id IS NOT NULL")
    stays_with_checkout = stays.selectExpr(
        "*", "date_add(checkin_date, durationOfStay) AS checkout_date"
    )
    blocks = split_hot_groups(
        stays_with_checkout,
        _GUEST_KEY,
        _ORDER,
        find_hot_keys(bookings.filter("user_id IS NOT NULL"), _GUEST_KEY),
    )
    overlap_candidates = with_running_aggregates(
        blocks,
        _GUEST_KEY,
        _ORDER,
        earlier=before("max", "struct(checkout_date, id, hotel_id)"),
    )
    return overlap_candidates.filter("earlier.checkout_date > checkin_date").selectExpr(
        "id",
        "user_id",
        "hotel_id",
        "checkin_date",
        "earlier.id AS earlier_id",
        "earlier.hotel_id AS earlier_hotel_id",
        "datediff(least(checkout_date, earlier.checkout_date), checkin_date) AS shared_nights",
    )


def guest_overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays that overlap an earlier stay by the same guest."""
    return find_overlapping_stays(read_table(spark, data_dir, "bookings"))
