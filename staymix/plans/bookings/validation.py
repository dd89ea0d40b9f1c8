"""Split raw bookings into valid rows and quarantined rows with rejection reasons."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions.dates import parse_date
from staymix.functions.stays import is_valid_stay
from staymix.operators.bookings import classify
from staymix.operators.skew import lookup_join
from staymix.outcome import Outcome, report_result
from staymix.schemas import BOOKING_FIELD_TYPES
from staymix.session import fits_broadcast
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.parquet import write_validation_results
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import read_hotels, table_paths

_VALIDATION_RULES = {
    "no_hotel": "hotel_id IS NULL",
    "unknown_hotel": "unlisted",
    "bad_checkin": "checkin_date IS NULL",
    "bad_checkout": f"{parse_date('srch_co')} IS NULL",
    "bad_duration": f"NOT {is_valid_stay('durationOfStay')}",
    "bad_children": "srch_children_cnt IS NULL OR srch_children_cnt < 0",
}


def with_rejection_reasons(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with all failed rules, comma-separated, or an empty string for a valid row.

    A small hotels table is broadcast. Otherwise the wide booking rows are joined only to the unknown hotel IDs. These
    are materialized first so that Spark knows how small they are and can still avoid shuffling the bookings.
    """
    if fits_broadcast(
        known_ids := hotels.selectExpr("hotel_id", "true AS listed").distinct()
    ):
        unknown_expr = "hotel_id IS NOT NULL AND listed IS NULL AS unlisted"
        flagged = bookings.join(known_ids, "hotel_id", "left").selectExpr(
            "*", unknown_expr
        )
    else:
        unknown_ids = (
            bookings.select("hotel_id")
            .dropna()
            .distinct()
            .join(hotels, "hotel_id", "left_anti")
        )
        unknown_lookup = materialize(unknown_ids, "unlisted-hotels").selectExpr(
            "hotel_id", "true AS unlisted"
        )
        flagged = lookup_join(bookings, unknown_lookup, ["hotel_id"])
    reason_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _VALIDATION_RULES.items()
    )
    return classify(flagged).selectExpr(
        *bookings.columns, f"concat_ws(',', {reason_exprs}) AS reasons"
    )


def validate_bookings(
    spark: SparkSession, bookings: str, hotels: str, output: str
) -> Outcome:
    """Write valid bookings unchanged and quarantine invalid ones with all columns and their rejection reasons.

    Both tables are written in one pass, to ``verdict=passed`` and ``verdict=quarantined`` under ``output``.
    Reports the input, clean and quarantined row counts.
    """
    require_no_overlap(spark, output, bookings, hotels)
    validated = with_rejection_reasons(
        read_bookings(spark, bookings, BOOKING_FIELD_TYPES), read_hotels(spark, hotels)
    )
    count_conditions = {
        "input_rows": "true",
        "clean_rows": "reasons = ''",
        "quarantined_rows": "reasons != ''",
    }
    quarantined, counts = write_validation_results(
        validated, output, "reasons != ''", **count_conditions
    )
    return report_result(quarantined, **counts)


def bookings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined bookings with their rejection reasons."""
    input_paths = table_paths(data_dir, "bookings", "hotels")
    result = validate_bookings(
        spark, *input_paths, create_scratch_folder(spark, "booking-validation")
    )
    return result.rows.select(
        "id", "delivery_no", "hotel_id", "srch_ci", "srch_co", "reasons"
    )
