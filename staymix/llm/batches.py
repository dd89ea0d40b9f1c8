"""Working on Arrow batches inside tasks, and adding up what the tasks have found."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Texts as bytes, null as empty. On bytes, ``lower`` changes only A-Z and ``split`` sees only ASCII white space."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that aren't null, end to end and without a copy, and their ``offsets_of``."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, byte_count: int) -> Iterator[slice]:
    """Consecutive slices of about ``byte_count`` bytes. No text is cut, so a slice may be longer by one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // byte_count, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, byte_count: int
) -> Batches:
    """The batches in pieces that hold about ``byte_count`` bytes of a column, which bounds a task's working memory."""
    return (
        batch[span]
        for batch in batches
        for span in iter_text_slices(batch[column], byte_count)
    )


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space, with A-Z lower-cased, and for each word the index of its text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    present = pc.not_equal(words, "")
    return (
        words.filter(present).dictionary_encode(),
        pc.list_parent_indices(lists).filter(present).to_numpy(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some runs starts if they are laid end to end, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` over all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_vectors(
    rows: DataFrame, partial: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Add up one vector per partition. The sum is a shuffle, so one vector is collected however many tasks ran."""

    def entries(batches: Batches) -> Batches:
        vector = np.ravel(partial(batches))
        filled = np.flatnonzero(vector)
        yield pa.record_batch(
            {"position": filled, "value": vector[filled].astype(np.float64)}
        )

    sums = (
        rows.mapInArrow(entries, "position BIGINT, value DOUBLE")
        .groupBy("position")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(length)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
