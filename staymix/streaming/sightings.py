"""Distinguish a key's new values from previously seen ones after a streaming aggregation.

In update mode, Spark emits an updated key's new aggregates but not its previous ones. To recover them, each value is
stored with its source file, and each file also becomes its own grouping key. A file belongs to exactly one micro-batch,
so the file keys that the aggregation emits identify the current micro-batch without relying on timestamps.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from staymix.sources.scratch import cached

# Grouping column that holds the file path hash in file marker rows and is null in data rows.
BATCH_FILE_COLUMN = "batch_file"


def with_file_lineage(stream: DataFrame) -> DataFrame:
    """Add the source path hash as ``file``, and pair each row with a marker row that sets only ``BATCH_FILE_COLUMN``."""
    with_file_hash = stream.selectExpr("*", "xxhash64(_metadata.file_path) AS file")
    return with_file_hash.selectExpr(
        f"stack(2, struct(*), NULL, NULL, file) AS (row, {BATCH_FILE_COLUMN})"
    ).select("row.*", BATCH_FILE_COLUMN)


def distinct_per_file_expr(value_expr: str) -> str:
    """Return an aggregate expression that collects distinct (file, value) pairs from ``with_file_lineage`` rows."""
    return f"collect_set(struct(file, {value_expr} AS value)) AS sightings"


@contextmanager
def now_and_formerly(touched: DataFrame) -> Iterator[DataFrame]:
    """Yield the non-marker keys with their distinct values before (``formerly``) and after (``now``) the micro-batch."""
    with cached(touched):
        batch_file_literals = [
            f"{file_hash}L"
            for (file_hash,) in touched.select(BATCH_FILE_COLUMN).dropna().collect()
        ]
        previous_entries_expr = f"filter(sightings, sighting -> sighting.file NOT IN ({', '.join(batch_file_literals) or 'NULL'}))"
        yield touched.filter(f"{BATCH_FILE_COLUMN} IS NULL").selectExpr(
            f"* EXCEPT (sightings, {BATCH_FILE_COLUMN})",
            "array_distinct(sightings.value) AS now",
            f"array_distinct({previous_entries_expr}.value) AS formerly",
        )
