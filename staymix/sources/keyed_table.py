"""Upserts on plain Parquet, for jobs that update a table incrementally instead of rebuilding it."""

import copy
import json
import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymix.functions import exprs
from staymix.operators.latest import latest_per_key
from staymix.sources import files

VERSION_COLUMN = "_version"
_DELETED_COLUMN = "_deleted"

# Config key and default for the target range size. A larger segment is split into ranges of about this size.
RANGE_BYTES_CONF = "spark.staymix.rangeBytes"
_DEFAULT_RANGE_BYTES = 32 * 2**20

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SEGMENTS_PER_COMPACTION = 4


class _Segment(NamedTuple):
    """A data folder, its size in bytes and its ``(file, min position, max position)`` ranges. Small ones are unsplit."""

    folder: str
    size: int
    ranges: Sequence[tuple[str, int, int]] = (("", _LOWEST, _HIGHEST),)


class KeyedTable:
    """A single-writer, merge-on-read table with one row per non-null key.

    An upsert writes only the changed rows to a new segment under ``parts/``, then commits the next manifest under
    ``versions/``, which lists the table's segments. Commits are atomic: a failure leaves either the old or the new
    version intact. A stream passes its micro-batch ID as the version, which makes replays idempotent.

    Large segments are range-partitioned by ``position``, an integer expression derived from the key that defaults to
    the first key column. A merge reads only the ranges it affects. Compaction is size-tiered, so small changes never
    rewrite a large table. Committed files are never modified or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        position: str | None = None,
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = schema
        self._fields = StructType.fromDDL(schema).fields
        self._position = f"coalesce({position or keys[0]}, 0L)"
        self._max_parts = max_parts
        self._range_bytes = int(
            spark.conf.get(RANGE_BYTES_CONF, str(_DEFAULT_RANGE_BYTES))
        )
        self._load(_find_latest_manifest_number(spark, path))

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version >= 0

    def before(self, version: int) -> "KeyedTable":
        """Return the snapshot a micro-batch started from, for reading, even if the batch is replayed after its commit."""
        snapshot = copy.copy(self)
        if self.version == version:
            snapshot._load(self._published - 1)
        return snapshot

    def read(self, with_version: bool = False) -> DataFrame:
        """Read the current rows, optionally with the version that last wrote each. Other ``_...`` columns are dropped.

        The oldest and largest segment is only anti-joined on the changed keys, which needs no shuffle if they are few.
        """
        df = self._scan(self._parts[:1])
        if delta_segments := self._parts[1:]:
            changes_df = self._scan(delta_segments)
            df = df.join(changes_df, self.keys, "left_anti").unionByName(
                self._newest(changes_df, delta_segments)
            )
        internal_cols = (
            field.name for field in self._fields if field.name.startswith("_")
        )
        return self._visible(df, *([VERSION_COLUMN] if with_version else [])).drop(
            *internal_cols
        )

    def read_last_upsert(self) -> DataFrame:
        """Read the rows written by the latest version."""
        return self._visible(self._scan(self._parts[-1:]))

    def between(self, low: int, high: int = _HIGHEST) -> DataFrame:
        """Read the current rows with a position between ``low`` and ``high``, inclusive."""
        matched_df = self._scan(self._parts, [(low, high)]).filter(
            f"{self._position} BETWEEN {low}L AND {high}L"
        )
        return self._visible(self._newest(matched_df, self._parts))

    def lookup(
        self, keys_df: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read current rows matching ``keys_df`` on the key, or on a ``join_keys`` subset that determines the position."""
        if not self.exists:
            return self._visible(self._scan([]))
        join_keys = list(join_keys or self.keys)
        matched_df = self._scan(self._parts, self._spans(keys_df)).join(
            keys_df.selectExpr(*join_keys).distinct(), join_keys, "left_semi"
        )
        return self._visible(self._newest(matched_df, self._parts))

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_if: str = "false",
        **notes: Any,
    ) -> None:
        """Insert or update rows by key, and delete the keys of rows that match ``delete_if``.

        ``notes`` are committed with the rows as manifest metadata.
        """
        version = self.version + 1 if version is None else version
        if version < self.version:
            raise ValueError(
                f"{self.path} is at version {self.version} and can't go back to {version}"
            )
        if version == self.version:
            # A replayed micro-batch must still be evaluated so that its stream's state is updated.
            df.write.format("noop").mode("append").save()
            return
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._fields
        )
        versioned_df = df.selectExpr(
            *cast_exprs,
            f"{version}L AS {VERSION_COLUMN}",
            f"coalesce({delete_if}, false) AS {_DELETED_COLUMN}",
        )
        segments = [*self._folded(), self._write_part(versioned_df)]
        notes = {**self.notes, **notes}
        manifest = {
            "schema": self._schema,
            "keys": self.keys,
            "version": version,
            "parts": segments,
            "notes": notes,
        }
        files.publish_text(
            self.spark,
            _manifest_path(self.path, self._published + 1),
            json.dumps(manifest),
        )
        self._published, self.version, self._parts, self.notes = (
            self._published + 1,
            version,
            segments,
            notes,
        )

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        **options: Any,
    ) -> None:
        """Union ``source_df`` with the existing rows for its keys, apply ``merge_fn``, and upsert the result.

        The source may have duplicate keys and is read up to three times. Columns missing on either side are null-filled.
        """
        self.upsert(
            merge_fn(
                source_df.unionByName(self.lookup(source_df), allowMissingColumns=True)
            ),
            version,
            **options,
        )

    def replace(
        self,
        existing_df: DataFrame,
        desired_df: DataFrame,
        version: int | None = None,
        **notes: Any,
    ) -> None:
        """Replace the rows in ``existing_df`` with ``desired_df``, writing only the inserts, updates and deletes."""
        value_struct = f"struct({', '.join(field.name for field in self._fields if field.name not in self.keys)})"
        old_df = existing_df.selectExpr(*self.keys, f"{value_struct} AS old")
        new_df = desired_df.selectExpr(*self.keys, f"{value_struct} AS new")
        changes_df = new_df.join(old_df, self.keys, "full").filter("NOT (new <=> old)")
        self.upsert(
            changes_df.selectExpr(*self.keys, "new.*", "new IS NULL AS gone"),
            version,
            delete_if="gone",
            **notes,
        )

    def unused_parts(self) -> list[str]:
        """List folders the current version doesn't reference: compacted segments and orphans of interrupted upserts."""
        unreferenced = set(files.list_folder(self.spark, f"{self.path}/parts")) - {
            segment.folder for segment in self._parts
        }
        return [f"{self.path}/parts/{name}" for name in sorted(unreferenced)]

    def _load(self, manifest_number: int) -> None:
        manifest = _read_manifest(self.spark, self.path, manifest_number)
        self._published = manifest_number
        self._parts = [_Segment(*segment) for segment in manifest.get("parts", [])]
        self.version: int = manifest.get("version", -1)
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def _spans(self, keys_df: DataFrame) -> Sequence[tuple[int, int]]:
        """Return sorted intervals covering the keys' positions in split segments, at most about 16 per range."""
        ranges = [
            (low, high)
            for segment in self._parts
            for file, low, high in segment.ranges
            if file
        ]
        if not ranges:
            return []
        low = min(low for low, _ in ranges)
        high = max(high for _, high in ranges)
        bucket_expr = (
            f"shiftright(position, {((high - low) // (16 * len(ranges))).bit_length()})"
        )
        positions_df = keys_df.selectExpr(f"{self._position} AS position").filter(
            f"position BETWEEN {low}L AND {high}L"
        )
        buckets_df = positions_df.groupBy(*exprs(bucket_expr)).agg(
            *exprs("min(position)", "max(position)")
        )
        return sorted((start, end) for _, start, end in buckets_df.collect())

    def _scan(
        self,
        segments: Sequence[_Segment],
        intervals: Sequence[tuple[int, int]] = ((_LOWEST, _HIGHEST),),
    ) -> DataFrame:
        """Read segments, skipping files whose range overlaps none of the intervals. Unsplit segments are read in full."""

        def overlaps_any_interval(low: int, high: int) -> bool:
            index = bisect_left(intervals, low, key=lambda interval: interval[1])
            return index < len(intervals) and intervals[index][0] <= high

        paths = [
            f"{self.path}/parts/{segment.folder}/{file}"
            for segment in segments
            for file, low, high in segment.ranges
            if not file or overlaps_any_interval(low, high)
        ]
        df = self.spark.read.schema(
            f"{self._schema}, {VERSION_COLUMN} BIGINT, {_DELETED_COLUMN} BOOLEAN"
        ).parquet(*paths)
        return df if paths else df.limit(0)

    def _newest(self, df: DataFrame, segments: Sequence[_Segment]) -> DataFrame:
        return (
            latest_per_key(df, self.keys, [VERSION_COLUMN]) if len(segments) > 1 else df
        )

    def _visible(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.filter(f"NOT {_DELETED_COLUMN}").selectExpr(
            *(field.name for field in self._fields), *extra_cols
        )

    def _folded(self) -> list[_Segment]:
        """Return the segments, compacting the newest if enough of them qualify or the segment limit is reached.

        A segment qualifies if it is at most twice the combined size of all newer segments.
        """
        sizes = [segment.size for segment in self._parts]
        start_index = len(self._parts) - 1
        at_segment_limit = len(sizes) >= self._max_parts
        start_index -= at_segment_limit
        while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        retained = self._parts[:start_index]
        to_compact = self._parts[start_index:]
        if not at_segment_limit and len(to_compact) < _SEGMENTS_PER_COMPACTION:
            return self._parts
        compacted_df = self._newest(self._scan(to_compact), to_compact)
        # Tombstones must be retained as long as an older segment may contain their keys.
        return [
            *retained,
            self._write_part(
                compacted_df
                if retained
                else compacted_df.filter(f"NOT {_DELETED_COLUMN}")
            ),
        ]

    def _write_part(self, df: DataFrame) -> _Segment:
        """Write a segment, evaluating ``df`` once, then rewrite it range-partitioned if it exceeds the target size."""
        staging_path = files.make_temporary_folder(
            self.spark, f"{self.path}/parts", "part"
        )
        df.write.mode("append").parquet(staging_path)
        segment = _Segment(
            staging_path.rpartition("/")[2],
            files.get_size_bytes(self.spark, staging_path),
        )
        if segment.size <= self._range_bytes:
            files.keep_temporary_folder(self.spark, staging_path)
            return segment
        sort_cols = exprs(self._position, *self.keys)
        split_segment = segment._replace(folder=f"{segment.folder}-ranges")
        partitioned_df = self._scan([segment]).repartitionByRange(
            math.ceil(segment.size / self._range_bytes), *sort_cols
        )
        partitioned_df.sortWithinPartitions(*sort_cols).write.parquet(
            f"{self.path}/parts/{split_segment.folder}"
        )
        files.remove_temporary_folder(self.spark, staging_path)
        bounds = exprs(f"min({self._position})", f"max({self._position})")
        return split_segment._replace(
            ranges=self._scan([split_segment])
            .groupBy("_metadata.file_name")
            .agg(*bounds)
            .collect()
        )


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current rows of any keyed table, using the schema and keys in its latest manifest."""
    if not (
        manifest := _read_manifest(
            spark, table, _find_latest_manifest_number(spark, table)
        )
    ):
        raise FileNotFoundError(f"no table is published at {table}")
    return KeyedTable(spark, table, manifest["schema"], manifest["keys"]).read()


def _find_latest_manifest_number(spark: SparkSession, path: str) -> int:
    """Return the latest manifest number, or 0 if there is none.

    Manifests are numbered consecutively from 1, so an exponential search avoids listing the folder.
    """

    def is_missing(manifest_number: int) -> bool:
        return not files.exists(spark, _manifest_path(path, manifest_number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def _read_manifest(
    spark: SparkSession, path: str, manifest_number: int
) -> dict[str, Any]:
    return (
        json.loads(files.read_text(spark, _manifest_path(path, manifest_number)))
        if manifest_number
        else {}
    )


def _manifest_path(path: str, manifest_number: int) -> str:
    return f"{path}/versions/{manifest_number}.json"
