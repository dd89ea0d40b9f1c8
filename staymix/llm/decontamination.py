"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Adjacent windows usually select the same
hash, so a text has far fewer fingerprints than words, yet two texts that share a window always share its fingerprint.

Documents are winnowed in one pass, and a fixed-size bitmap filter discards fingerprints that cannot be in the
benchmark. Each remaining candidate is expanded to the windows that selected it and joined to the benchmark on both
fingerprint and window text. This makes the result exact and avoids join fan-out on k-grams shared by many items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, split
from xxhash import xxh3_64_intdigest

from staymix.functions import exprs
from staymix.llm.batches import (
    Batches,
    iter_chunks,
    lengths_to_offsets,
    ranges,
    to_utf8_bytes,
)
from staymix.llm.tables import select_keyed_texts, read_corpus, row_key
from staymix.sources.scratch import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5

_BITMAP_WORDS = 2**21
_CHUNK_BYTES = 2**19
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Each fingerprint carries the ``passage`` covered by its ``width``-word windows, beginning at word offset ``start``.
_FINGERPRINTS_DDL = (
    "ARRAY<STRUCT<fingerprint BIGINT, start BIGINT, width INT, passage BINARY>>"
)
_FINGERPRINTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "fingerprint": pa.int64(),
            "start": pa.int64(),
            "width": pa.int32(),
            "passage": pa.binary(),
        }
    )
)
_WINDOWS_EXPR = """inline(transform(
    sequence(0, size(words) - width),
    i -> struct(start + i AS first_word, array_join(slice(words, i + 1, width), ' ') AS window)))"""
# With starts and ends sorted independently, a merged span ends wherever the next start exceeds the current end.
_MERGED_SPANS_EXPR = """zip_with(
    filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
    filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1)),
    (start, end) -> named_struct('start', start, 'end', end))"""


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``spans`` overlapping the benchmark and matching ``item_ids``.

    A window is ``window`` consecutive words of a benchmark item, or all the words of a shorter item. Spans are merged
    window matches, given as word offsets with an exclusive end. Item ids are sorted strings, with the empty string
    for a null id. The k-gram size ``gram`` affects only performance.

    Null and empty texts have no words in either input. Duplicate documents each get an output row, while duplicate
    items count once. An empty benchmark produces no matches.
    """
    word_counts_df, matches_df = _find_shared_windows(
        documents_df, benchmark_df, window, gram
    )
    document_matches_df = matches_df.groupBy("row_key").agg(
        *exprs(
            "collect_set(struct(first_word AS start, first_word + width AS end)) AS windows",
            "sort_array(collect_set(item_id)) AS item_ids",
        )
    )
    bounds_df = document_matches_df.selectExpr(
        "*", "sort_array(windows.start) AS starts", "sort_array(windows.end) AS ends"
    )
    return word_counts_df.join(
        bounds_df.selectExpr("row_key", f"{_MERGED_SPANS_EXPR} AS spans", "item_ids"),
        "row_key",
        "left",
    ).selectExpr(
        "row_key.doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a span, preserving all columns."""
    _, matches_df = _find_shared_windows(documents_df, benchmark_df, window, gram)
    contaminated_df = materialize(
        matches_df.select("row_key").distinct(), "contaminated"
    )
    return documents_df.join(
        contaminated_df,
        row_key(documents_df) == contaminated_df["row_key"],
        "left_anti",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the matched words and benchmark items for each document in ``data_dir``, using ten-word windows."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def _find_shared_windows(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts, and matches with one row per occurrence of an item's window in a document."""
    if min(window, gram) < 1:
        raise ValueError("windows and grams need at least one word")
    item_windows_df = materialize(
        _expand_to_windows(_winnow_items(benchmark_df, window, gram), "item_id").drop(
            "first_word"
        ),
        "item-windows",
    )
    widths = [row.width for row in item_windows_df.select("width").distinct().collect()]
    fingerprints_df = materialize(
        _winnow_documents(
            documents_df, widths, gram, _broadcast_fingerprint_bitmap(item_windows_df)
        ),
        "fingerprint-hits",
    )
    # Both sides are materialized, so Spark broadcasts the item windows if small and otherwise splits skewed partitions.
    matches_df = _expand_to_windows(fingerprints_df, "row_key").join(
        item_windows_df, ["fingerprint", "width", "window"]
    )
    return fingerprints_df.select("row_key", "n_words"), matches_df


def _expand_to_windows(fingerprints_df: DataFrame, key_col: str) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it."""
    exploded_df = fingerprints_df.selectExpr(key_col, "inline(marks)").withColumn(
        "words", split(col("passage").cast("string"), " ")
    )
    return exploded_df.selectExpr(key_col, "fingerprint", "width", _WINDOWS_EXPR)


def _broadcast_fingerprint_bitmap(item_windows_df: DataFrame) -> Broadcast:
    """Broadcast a bitmap of item fingerprints as the indices and values of its non-zero words (at most 32 MiB)."""
    word_index_expr = f"shiftright(fingerprint, 6) & {_BITMAP_WORDS - 1}"
    bitmap_words = (
        item_windows_df.groupBy(expr(word_index_expr))
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63)))"))
        .toArrow()
    )
    return item_windows_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in bitmap_words.columns]
    )


def _winnow_items(benchmark_df: DataFrame, window: int, gram: int) -> DataFrame:
    def winnow_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            texts = _TokenizedTexts(chunk["text"])
            widths = np.minimum(texts.lengths, window)
            fingerprints = [[] for _ in widths]
            for width in set(widths.tolist()) - {0}:
                runs = texts.winnow(width, gram)
                for text_index, record in texts.marks(
                    runs[widths[runs.owner] == width], width
                ):
                    fingerprints[text_index].append(record)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "marks": pa.array(fingerprints, _FINGERPRINTS_ARROW_TYPE),
                }
            )

    items_df = benchmark_df.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).distinct()
    return items_df.mapInArrow(
        winnow_partition, f"item_id STRING, marks {_FINGERPRINTS_DDL}"
    )


def _winnow_documents(
    documents_df: DataFrame,
    widths: Sequence[int],
    gram: int,
    bitmap_broadcast: Broadcast,
) -> DataFrame:
    def winnow_partition(batches: Batches) -> Batches:
        bitmap = np.zeros(_BITMAP_WORDS, np.int64)
        bitmap.put(*bitmap_broadcast.value)
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            texts = _TokenizedTexts(chunk["text"])
            fingerprints = [[] for _ in texts.lengths]
            for width in widths:
                runs = texts.winnow(width, gram)
                bits = bitmap[(runs.fingerprint >> 6) & (_BITMAP_WORDS - 1)] >> (
                    runs.fingerprint & 63
                )
                for text_index, record in texts.marks(runs[bits & 1 == 1], width):
                    fingerprints[text_index].append(record)
            columns = {
                "row_key": chunk["row_key"],
                "n_words": texts.lengths,
                "marks": pa.array(fingerprints, _FINGERPRINTS_ARROW_TYPE),
            }
            yield pa.record_batch(columns)

    keyed_df = select_keyed_texts(documents_df)
    key_type = keyed_df.schema["row_key"].dataType.simpleString()
    return keyed_df.mapInArrow(
        winnow_partition,
        f"row_key {key_type}, n_words BIGINT, marks {_FINGERPRINTS_DDL}",
    )


class _TokenizedTexts:
    """A batch of texts split into words, with all word hashes stored in one flat array."""

    def __init__(self, texts: pa.Array):
        self._words = [
            text.lower().translate(_TO_SPACES).split() for text in to_utf8_bytes(texts)
        ]
        self._hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(self._words)), np.uint64
        )
        self.lengths = np.fromiter(map(len, self._words), np.int64)

    def winnow(self, width: int, gram: int) -> np.recarray:
        """Return one record per run of consecutive windows with the same ``fingerprint``.

        ``owner`` is the text index, ``start`` is the run's word offset and ``count`` is its number of windows.
        """
        gram = min(gram, width)
        hashes = self._hashes
        for shift in range(1, gram):
            hashes = hashes[:-1] * _ODD_MULTIPLIER + self._hashes[shift:]
        for _ in range(width - gram):
            hashes = np.minimum(hashes[:-1], hashes[1:])
        window_counts = np.maximum(self.lengths - width + 1, 0)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        window_starts = ranges(0, window_counts)
        min_hashes = hashes.view(np.int64)[
            lengths_to_offsets(self.lengths)[text_indices] + window_starts
        ]
        run_starts = np.flatnonzero(
            (window_starts == 0) | (min_hashes != np.roll(min_hashes, 1))
        )
        fields = [
            min_hashes[run_starts],
            text_indices[run_starts],
            window_starts[run_starts],
            np.diff(run_starts, append=len(min_hashes)),
        ]
        return np.rec.fromarrays(
            fields, names=["fingerprint", "owner", "start", "count"]
        )

    def marks(self, runs: np.recarray, width: int) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text_index, (fingerprint, start, width, passage))`` for each record from ``winnow``."""
        for fingerprint, text_index, start, count in runs.tolist():
            yield text_index, (
                fingerprint,
                start,
                width,
                b" ".join(self._words[text_index][start : start + count + width - 1]),
            )
