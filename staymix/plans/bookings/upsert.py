"""Maintain a table of current bookings, deduplicating resent and amended bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col

from staymix.functions import exprs
from staymix.schemas import BOOKING_FIELD_TYPES, to_ddl
from staymix.sources.bookings import read_bookings
from staymix.sources.keyed_table import KeyedTable
from staymix.sources.locations import require_no_overlap
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import table_path

_CONTENT_COLUMNS = ["hotel_id", "srch_ci", "srch_co", "srch_children_cnt"]
_FIELDS = ["id", *_CONTENT_COLUMNS, "delivery_no"]
_SCHEMA = (
    f"{to_ddl(BOOKING_FIELD_TYPES, _FIELDS)}, first_delivery_no BIGINT, version_cnt INT, amended BOOLEAN, "
    "_deliveries ARRAY<BIGINT>"
)


def open_booking_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the current bookings table. Its ``deliveries`` metadata holds a checksum of each delivery's merged files."""
    return KeyedTable(spark, path, _SCHEMA, ["id"])


def merge_deliveries(
    spark: SparkSession,
    bookings: str,
    table: str,
    deliveries: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert the given deliveries (all by default) into the current bookings table.

    Deliveries can be merged in any order, even while their files are still landing. A delivery is skipped only if its
    files match the stored checksum, and merging a row is idempotent.
    """
    require_no_overlap(spark, table, bookings)
    target = open_booking_table(spark, table)
    source = read_bookings(spark, bookings, _FIELDS)
    source_checksums = _compute_delivery_checksums(
        source
        if deliveries is None
        else source.filter(col("delivery_no").isin(list(deliveries)))
    )
    stored_checksums = dict(target.notes.get("deliveries", []))
    if pending := [
        delivery_no
        for delivery_no, checksum in source_checksums.items()
        if stored_checksums.get(delivery_no) != checksum
    ]:
        versions = source.filter(col("delivery_no").isin(pending))
        updates = versions.selectExpr(
            "*", "array(delivery_no) AS _deliveries", "false AS amended"
        )
        updates = materialize(updates, "arrivals") if target.exists else updates
        target.merge(
            updates,
            _merge_booking_histories,
            deliveries=sorted((stored_checksums | source_checksums).items()),
        )
    return target.read()


def bookings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier deliveries, merge the last one incrementally, and return the current bookings."""
    bookings_path = table_path(data_dir, "bookings")
    target_path = create_scratch_folder(spark, "current-bookings")
    deliveries = sorted(
        _compute_delivery_checksums(
            read_bookings(spark, bookings_path, ["delivery_no"])
        )
    )
    merge_deliveries(spark, bookings_path, target_path, deliveries[:-1])
    return merge_deliveries(spark, bookings_path, target_path, deliveries[-1:])


def _compute_delivery_checksums(bookings: DataFrame) -> dict[int, int]:
    """Compute a checksum for each delivery from the paths and sizes of its files."""
    file_hashes = bookings.selectExpr(
        "delivery_no", "xxhash64(_metadata.file_path, _metadata.file_size) AS file"
    ).distinct()
    return dict(file_hashes.groupBy("delivery_no").agg(bit_xor("file")).collect())


def _merge_booking_histories(histories: DataFrame) -> DataFrame:
    """Merge partial, possibly overlapping delivery histories into one row per booking."""
    content_cols = ", ".join(_CONTENT_COLUMNS)
    merged = histories.groupBy("id").agg(
        *exprs(
            f"max(struct(delivery_no, {content_cols})) AS latest",
            "sort_array(array_distinct(flatten(collect_set(_deliveries)))) AS _deliveries",
            f"bool_or(amended) OR min(struct({content_cols})) != max(struct({content_cols})) AS amended",
        )
    )
    history_exprs = [
        "_deliveries[0] AS first_delivery_no",
        "size(_deliveries) AS version_cnt",
        "amended",
        "_deliveries",
    ]
    return merged.selectExpr("id", "latest.*", *history_exprs)
