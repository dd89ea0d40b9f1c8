"""Extract the main text of web pages by removing boilerplate repeated across the pages of a host.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings that distinct pages
share. Not every repeat is boilerplate: articles quote each other, and whole pages get duplicated. A repeat is removed
if it occurs on nearly all pages, or in a template slot (a DOM path) whose content is almost always repeated.

The remaining text is then filtered by markup to remove boilerplate that repetition can't detect: reader comments,
one-off adverts, and the menus of a single-page host.

Large hosts are hash-partitioned into shards of a few hundred pages, which bounds task memory without affecting the
result. A suffix array finds repeats within a shard, and 64-bit hashes of all token windows find repeats across shards.
Page, repeat and slot counts are then aggregated per host.
"""

import zlib
from collections.abc import Callable
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from staymix.functions import exprs
from staymix.llm.batches import (
    Batches,
    iter_chunks,
    lengths_to_offsets,
    ranges,
    get_bytes_and_offsets,
)
from staymix.llm.markup import ARTICLE, PLAIN, Block, read_pages
from staymix.llm.shared_keys import (
    REQUEST_SCHEMA,
    find_shared_keys,
    owner_bounds,
    build_requests,
    get_response_keys,
)
from staymix.llm.suffix_array import RepeatedSubstrings, cover
from staymix.llm.tables import read_corpus
from staymix.sources.scratch import materialize

REPEAT_TOKENS = 8
SHARD_PAGES = 256

_SHARD_BYTES = 2**24
_CHUNK_BYTES = 2**22
# Minimum fraction of a host's pages for a site-wide repeat, and minimum fraction of repeated words for a template slot.
_TEMPLATE_SHARE = 0.8
# Pages with a lower fraction of unique text may be near-duplicates, so they are excluded from template detection.
_ORIGINAL_SHARE = 0.25
# When locating the main text, a word's weight grows by this factor from plain markup to <main> and again to <article>.
_ZONE_FACTOR = 5.0
_BLOCK_START, _BLOCK_END = -1, -2
# Windows are prefiltered by cell, a short hash. This many cells per byte of a host's HTML keeps collisions rare.
_CELLS_PER_BYTE = 8
_BUCKET_CELLS = 2**26
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

_HOST_EXPR = r"lower(regexp_extract(coalesce(url, ''), r'^\s*(?:(?:\w[\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)', 1))"
_VOTES_SCHEMA = """host STRING, shards BIGINT, topic STRING, bucket BIGINT, key BIGINT,
    pages BIGINT, words BIGINT, repeats BIGINT"""
_BLOCK_DTYPE = np.dtype(
    [
        ("words", "<i4"),
        ("slot", "<i8"),
        ("zone", "i1"),
        ("is_title", "?"),
        ("reach", "<i4"),
    ]
)


def extract_main_text(
    pages: DataFrame, repeat_tokens: int = REPEAT_TOKENS, shard_pages: int = SHARD_PAGES
) -> DataFrame:
    """Return ``page_id, url``, the main ``text`` and removed word counts for each row of ``page_id, url, html``.

    ``repeated_words`` counts the words removed as repeats, and ``marked_words`` those removed by their markup alone. A
    repeat has at least ``repeat_tokens`` tokens or is a whole block. Blocks are joined by one space, in page order.

    Null, empty or textless HTML yields an empty string, and malformed HTML is parsed on a best-effort basis. Pages
    without a usable URL are grouped as one host. Duplicate pages are counted once, but each gets an output row. Other
    columns are ignored, and empty input returns no rows. The result doesn't depend on ``shard_pages``.
    """
    host_pages = pages.selectExpr(
        "page_id",
        "url",
        f"{_HOST_EXPR} AS host",
        "xxhash64(page_id, url, html) AS draw",
        "html",
    )
    shards_expr = f"ceil(greatest(count(*) / {shard_pages}, sum(octet_length(html)) / {_SHARD_BYTES})) AS shards"
    host_sizes = host_pages.groupBy("host").agg(
        *exprs(shards_expr, f"{_CELLS_PER_BYTE} * sum(octet_length(html)) AS cells")
    )
    large_hosts = materialize(host_sizes.filter("shards > 1"), "large-hosts")
    id_schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url STRING"
    parsed = host_pages.mapInArrow(
        _parse_pages,
        f"{id_schema}, host STRING, draw BIGINT, text BINARY, blocks BINARY",
    )
    with_host_sizes = parsed.join(large_hosts, "host", "left").fillna(
        {"shards": 1, "cells": 0}
    )
    pages_by_shard = with_host_sizes.withColumn(
        "shard", expr("pmod(draw, shards)")
    ).groupBy("host", "shard")

    def apply_per_shard(
        func: Callable[[_Site, pa.Table], pa.Table], responses: DataFrame, schema: str
    ) -> DataFrame:
        def process_shard(shard: pa.Table, mail: pa.Table) -> pa.Table:
            return (
                func(_Site(shard, repeat_tokens), mail) if len(shard) else pa.table({})
            )

        return pages_by_shard.cogroup(responses.groupBy("host", "shard")).applyInArrow(
            process_shard, schema
        )

    # Keep all steps in one query plan so that they reuse the same shuffle of the text.
    shared_cells = find_shared_keys(
        pages_by_shard.applyInArrow(
            lambda shard: _build_cell_requests(_Site(shard, repeat_tokens)),
            REQUEST_SCHEMA,
        )
    )
    shared_hashes = find_shared_keys(
        apply_per_shard(_build_hash_requests, shared_cells, REQUEST_SCHEMA)
    )
    template = _detect_template(
        apply_per_shard(_Site.votes, shared_hashes, _VOTES_SCHEMA)
    )
    schema = f"{id_schema}, text STRING, repeated_words BIGINT, marked_words BIGINT"
    return apply_per_shard(
        _extract_shard_text,
        shared_hashes.unionByName(template, allowMissingColumns=True),
        schema,
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page in ``data_dir``."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "repeated_words",
        "marked_words",
    )


def _parse_pages(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        pages = read_pages(chunk["html"].fill_null("").to_pylist())
        texts, blocks = (
            pa.array(column, pa.binary())
            for column in zip(*map(_serialize_blocks, pages))
        )
        yield chunk.drop_columns("html").append_column("text", texts).append_column(
            "blocks", blocks
        )


def _serialize_blocks(blocks: list[Block]) -> tuple[bytes, bytes]:
    """Serialize a page's text and its ``_BLOCK_DTYPE`` records separately, for better compression."""
    text = " ".join(block.text for block in blocks).encode()
    records = np.array(
        [(block_text.count(" ") + 1, *metadata) for block_text, *metadata in blocks],
        _BLOCK_DTYPE,
    ).tobytes()
    return zlib.compress(text, wbits=-zlib.MAX_WBITS), zlib.compress(
        records, wbits=-zlib.MAX_WBITS
    )


def _unpack(column: pa.ChunkedArray) -> list[bytes]:
    return [
        zlib.decompress(compressed, -zlib.MAX_WBITS)
        for compressed in column.to_pylist()
    ]


def _build_cell_requests(site: "_Site") -> pa.Table:
    """Build requests for the cells shared with other shards. Only windows in those cells can repeat across shards."""
    if site.shards == 1:
        return pa.table({})
    cells = _sorted_unique(site.cell_of_window)
    return pa.Table.from_pylist(
        build_requests(
            site.shard, "cells", cells, np.full(len(cells), site.number), _BUCKET_CELLS
        )
    )


def _build_hash_requests(site: "_Site", mail: pa.Table) -> pa.Table:
    """Build requests for windows in shared cells that occur in distinct pages, and for cross-shard duplicate pages."""
    if site.shards == 1:
        return pa.table({})
    bucket_width = (2**63 - 1) // site.buckets
    is_candidate = _is_in(site.cell_of_window, get_response_keys(mail, "cells"))
    hashes, min_owners, max_owners = owner_bounds(
        site.hashes[is_candidate], site.editions[site.page_of_window[is_candidate]]
    )
    # If distinct pages in this shard share a window, use the shard as its owner so any match elsewhere is a repeat.
    window_requests = build_requests(
        site.shard,
        "windows",
        hashes,
        np.where(min_owners == max_owners, min_owners, site.number),
        bucket_width,
    )
    content_hashes, min_row_hashes, _ = owner_bounds(
        site.editions, site.shard["draw"].to_numpy()
    )
    return pa.Table.from_pylist(
        window_requests
        + build_requests(
            site.shard,
            "copies",
            content_hashes,
            min_row_hashes,
            bucket_width,
            spare_least=True,
        )
    )


def _detect_template(shard_counts: DataFrame) -> DataFrame:
    """Find each host's site-wide windows and template slots, and replicate them to all of its shards.

    Each ``key`` occurs on ``pages`` of the host's ``originals`` non-duplicate pages.
    """
    sum_exprs = exprs(
        *(f"sum({name}) AS {name}" for name in ("pages", "words", "repeats"))
    )
    totals = shard_counts.groupBy("host", "shards", "topic", "bucket", "key").agg(
        *sum_exprs
    )
    original_count = expr(
        "max(if(topic = 'originals', pages, 0)) OVER (PARTITION BY host, bucket)"
    )
    is_site_wide = f"topic = 'spread' AND pages >= {_TEMPLATE_SHARE}D * originals"
    is_template_slot = f"topic = 'slots' AND repeats >= {_TEMPLATE_SHARE}D * words AND pages >= originals / 10"
    template_keys = totals.withColumn("originals", original_count).filter(
        f"({is_site_wide}) OR ({is_template_slot})"
    )
    explode_shards_expr = "explode(sequence(0L, shards - 1)) AS shard"
    return template_keys.selectExpr(
        "host", explode_shards_expr, "topic", "key", "pages", "originals"
    )


def _extract_shard_text(site: "_Site", mail: pa.Table) -> pa.Table:
    is_boilerplate = site.boilerplate(mail)
    is_main_text = site.in_main_text(~is_boilerplate) & ~is_boilerplate
    removed_counts = {
        "repeated_words": site.count(is_boilerplate),
        "marked_words": site.count(~is_boilerplate & ~is_main_text),
    }
    return pa.table(
        {
            "page_id": site.shard["page_id"],
            "url": site.shard["url"],
            "text": site.join(is_main_text),
            **removed_counts,
        }
    )


def _get_template_page_counts(
    keys: np.ndarray, mail: pa.Table, topic: str
) -> np.ndarray:
    """Return the number of the host's non-duplicate pages that contain each key, or 0 for keys not in the template."""
    rows = mail.filter(pc.equal(mail["topic"], topic))
    return (
        rows["pages"]
        .take(pc.index_in(keys, rows["key"].combine_chunks()))
        .fill_null(0)
        .to_numpy()
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. Sorting is much faster than the hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    return np.array(
        [
            xxh3_64_intdigest(data[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        np.uint64,
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks, each mixed with its distance from the word's end."""
    data, offsets = get_bytes_and_offsets(words)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return _splitmix64_finalize(
            _splitmix64_finalize(
                uint64_view[starts] & _BYTE_MASKS.take(remaining_bytes, mode="clip")
            )
            + remaining_bytes.view(np.uint64)
        )

    lengths = np.diff(offsets)
    hashes = hash_chunks(offsets[:-1], lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_of_chunk = np.repeat(long_words, extra_chunk_counts)
    chunk_offsets = 8 * ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        word_of_chunk,
        hash_chunks(
            offsets[word_of_chunk] + chunk_offsets,
            lengths[word_of_chunk] - chunk_offsets,
        ),
    )
    return hashes


def _hash_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` tokens starting at each position in a stream of token hashes."""
    padded = np.pad(tokens, (0, length))
    hashes = np.zeros_like(tokens)
    for offset in range(length):
        hashes *= _HASH_BASE
        hashes += padded[offset : offset + len(tokens)]
    return _splitmix64_finalize(hashes)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class _Site:
    """The blocks and words of one shard of a host, stored as flat arrays. Masks are per word unless noted otherwise."""

    def __init__(self, shard: pa.Table, repeat_tokens: int):
        self.shard = shard
        self.number, self.shards, self.cells = (
            shard[name][0].as_py() for name in ("shard", "shards", "cells")
        )
        self.buckets = self.cells // _BUCKET_CELLS + 1
        pages = _unpack(shard["blocks"])
        texts = [text for text in _unpack(shard["text"]) if text]
        blocks = np.frombuffer(b"".join(pages), _BLOCK_DTYPE)
        block_counts = np.array([len(page) // _BLOCK_DTYPE.itemsize for page in pages])
        self._pages = len(pages)
        self._repeat_tokens = repeat_tokens
        self._words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        ).flatten()
        self._sizes = blocks["words"].astype(np.int64)
        self._slot_keys, self._slots = np.unique(blocks["slot"], return_inverse=True)
        self._zones = blocks["zone"].astype(np.int64)
        self._reach = blocks["reach"].astype(np.int64)
        self._titles = np.flatnonzero(blocks["is_title"])
        self._place_on_page = ranges(0, block_counts)
        self._page_of_block = np.repeat(np.arange(self._pages), block_counts)
        self._block_of_word = np.repeat(np.arange(len(blocks)), self._sizes)
        self._page_of_word = self._page_of_block[self._block_of_word]
        self._content = (self._zones >= PLAIN)[self._block_of_word]
        self._lay_out_tokens(repeat_tokens)

    @cached_property
    def editions(self) -> np.ndarray:
        """The content hash of each page. Duplicate pages have the same hash."""
        return _hash_texts(self.join(self._content)).view(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each window's tokens, consistent across shards."""
        hashes = _hash_ngrams(self._token_hashes, self._repeat_tokens)
        short_starts = np.flatnonzero(self._lengths < self._repeat_tokens)
        hashes[short_starts] = 0
        for offset in range(self._repeat_tokens):
            short_starts = short_starts[offset < self._lengths[short_starts]]
            hashes[short_starts] = _splitmix64_finalize(
                hashes[short_starts] + self._token_hashes[short_starts + offset]
            )
        return hashes[self._starts].view(np.int64)

    @property
    def cell_of_window(self) -> np.ndarray:
        """The cell of each window, derived from the minimum hash of its n-grams of 3/4 the window length.

        This is winnowing (Schleimer et al., 2003): identical windows share a cell, as do many adjacent ones, which
        halves the number of cells to shuffle. A short block's cell is derived from its full hash instead.
        """
        max_shift = self._repeat_tokens // 4
        ngram_hashes = np.pad(
            _hash_ngrams(self._token_hashes, self._repeat_tokens - max_shift),
            (0, max_shift),
        )
        min_hashes = reduce(
            np.minimum,
            (
                ngram_hashes[shift : shift + len(self._lengths)]
                for shift in range(max_shift + 1)
            ),
        )
        is_short = self._lengths[self._starts] < self._repeat_tokens
        return (
            np.where(is_short, self.hashes.view(np.uint64), min_hashes[self._starts])
            % self.cells
        ).view(np.int64)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` on each page."""
        return np.bincount(self._page_of_word[mask], minlength=self._pages)

    def join(self, mask: np.ndarray) -> pa.Array:
        """Concatenate the words selected by ``mask`` into one string per page."""
        words_by_page = pa.ListArray.from_arrays(
            lengths_to_offsets(self.count(mask)).astype(np.int32),
            self._words.filter(mask),
        )
        return pc.binary_join(words_by_page, " ")

    def votes(self, mail: pa.Table) -> pa.Table:
        """Compute this shard's partial counts of non-duplicate pages and of their repeated windows and slots."""
        window_mask = self._repeated_windows(mail)
        is_repeated = self._cover(window_mask)
        # Deduplicate by content hash, keeping the page with the lowest row hash (``draw``) across the host.
        row_hash_order = np.argsort(self.shard["draw"].to_numpy())
        is_original = np.isin(
            np.arange(self._pages),
            row_hash_order[
                np.unique(self.editions[row_hash_order], return_index=True)[1]
            ],
        )
        is_original &= ~_is_in(self.editions, get_response_keys(mail, "copies"))
        is_original &= self.count(
            self._content & ~is_repeated
        ) > _ORIGINAL_SHARE * self.count(self._content)

        def build_count_table(
            topic: str, keys: np.ndarray, pages: np.ndarray, **word_counts: np.ndarray
        ) -> pa.Table:
            constant_columns = {
                "host": self.shard["host"][0],
                "shards": self.shards,
                "topic": topic,
            }
            counts = {
                "pages": pages,
                "words": np.zeros_like(keys),
                "repeats": np.zeros_like(keys),
            } | word_counts
            numeric_columns = {"bucket": keys % self.buckets, "key": keys, **counts}
            return pa.table(
                {
                    name: pa.repeat(value, len(keys))
                    for name, value in constant_columns.items()
                }
                | {
                    name: values.astype(np.int64)
                    for name, values in numeric_columns.items()
                }
            )

        def count_distinct_pages(groups: np.ndarray, pages: np.ndarray) -> np.ndarray:
            return np.bincount(
                _sorted_unique(groups * self._pages + pages) // self._pages
            )

        window_mask &= is_original[self.page_of_window]
        hashes, hash_of_window = np.unique(
            self.hashes[window_mask], return_inverse=True
        )
        block_mask = is_original[self._page_of_block]
        keys, slots = np.unique(
            self._slot_keys[self._slots[block_mask]], return_inverse=True
        )
        words, repeats = (
            np.bincount(slots, counts[block_mask])
            for counts in (self._sizes, self._per_block(is_repeated))
        )
        count_tables = [
            # Replicate the non-duplicate page count to every bucket so that each can filter its keys independently.
            build_count_table(
                "originals",
                np.arange(self.buckets),
                np.full(self.buckets, is_original.sum()),
            ),
            build_count_table(
                "spread",
                hashes,
                count_distinct_pages(hash_of_window, self.page_of_window[window_mask]),
            ),
            build_count_table(
                "slots",
                keys,
                count_distinct_pages(slots, self._page_of_block[block_mask]),
                words=words,
                repeats=repeats,
            ),
        ]
        return pa.concat_tables(count_tables).combine_chunks()

    def boilerplate(self, mail: pa.Table) -> np.ndarray:
        """Return a mask of the words in site-wide repeats or in mostly repeated blocks within template slots."""
        original_count = pc.max(mail["originals"]).as_py()
        if not original_count:
            return np.zeros(len(self._words), bool)
        # Use a higher threshold for removing text that the markup identifies as the page's article.
        min_pages = np.where(
            self._zones == ARTICLE,
            max(3, original_count / 2),
            max(2, original_count / 10),
        )
        is_site_wide = (
            _get_template_page_counts(self.hashes, mail, "spread")
            >= min_pages[self._block_of_token[self._starts]]
        )
        is_template_block = (
            _get_template_page_counts(self._slot_keys, mail, "slots")[self._slots]
            >= min_pages
        )
        if is_template_block.any():
            is_template_block &= (
                2 * self._per_block(self._cover(self._repeated_windows(mail)))
                >= self._sizes
            )
        return self._cover(is_site_wide) | is_template_block[self._block_of_word]

    def in_main_text(self, candidate_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words from each page's title to the end of its highest-scoring container.

        Only words in that container's zone or a higher-ranked zone are included.
        """
        block_scores = self._per_block(candidate_mask) * np.where(
            self._zones >= PLAIN, _ZONE_FACTOR**self._zones, 0
        )
        # Identify each container by the index of its last block.
        container_ids = (
            np.arange(len(block_scores)) - self._place_on_page + self._reach - 1
        )
        container_scores = np.where(
            block_scores > 0, np.bincount(container_ids, block_scores)[container_ids], 0
        )
        ranked = np.lexsort([-container_scores, self._page_of_block])
        anchors = ranked[np.arange(len(ranked)) - self._place_on_page]
        is_eligible = (self._zones >= np.maximum(self._zones[anchors], PLAIN)) & (
            self._place_on_page < self._reach[anchors]
        )
        # Start at the last title before the top container, or else at the container itself if it contains the title.
        titles = self._titles[is_eligible[self._titles]]
        starts = np.zeros(self._pages, np.int64)
        starts[self._page_of_block[titles]] = anchors[titles]
        leading_titles = titles[titles < anchors[titles]]
        starts[self._page_of_block[leading_titles]] = leading_titles
        return (
            is_eligible & (np.arange(len(is_eligible)) >= starts[self._page_of_block])
        )[self._block_of_word]

    def _lay_out_tokens(self, repeat_tokens: int) -> None:
        """Build the token stream and its windows. A window is ``repeat_tokens`` tokens of a page, or a shorter block.

        A block is encoded as a start token, its words and an end token. Word tokens include their slot, so an article
        that quotes a footer doesn't match it. Each page ends with a unique sentinel, so no repeat spans two pages.
        """
        is_last_block = np.diff(self._page_of_block, append=self._pages) > 0
        token_counts = self._sizes + 2 + is_last_block
        offsets = lengths_to_offsets(token_counts)
        positions = ranges(offsets[:-1] + 1, self._sizes)
        tokens = np.full(offsets[-1], _BLOCK_END)
        tokens[offsets[:-1]] = _BLOCK_START
        tokens[offsets[1:][is_last_block] - 1] = (
            _BLOCK_END - 1 - self._page_of_block[is_last_block]
        )
        lengths = np.full(len(tokens), repeat_tokens)
        lengths[offsets[:-1]] = np.minimum(self._sizes + 2, repeat_tokens)
        self._marks, self._lengths, self._positions = tokens, lengths, positions
        self._block_of_token = np.repeat(np.arange(len(token_counts)), token_counts)
        page_of_token = self._page_of_block[self._block_of_token]
        page_ends = np.cumsum(np.bincount(page_of_token))
        self._starts = np.flatnonzero(
            np.arange(len(tokens)) + lengths < page_ends[page_of_token]
        )
        self.page_of_window = page_of_token[self._starts]

    @cached_property
    def _token_hashes(self) -> np.ndarray:
        token_hashes = _splitmix64_finalize(self._marks.view(np.uint64))
        slot_hashes = _splitmix64_finalize(self._slot_keys.view(np.uint64))[self._slots]
        token_hashes[self._positions] = (
            _hash_words(self._words) ^ slot_hashes[self._block_of_word]
        )
        return token_hashes

    def _repeated_windows(self, mail: pa.Table) -> np.ndarray:
        """Return a mask of the windows that occur in pages with different content hashes, in any shard of the host."""
        tokens = self._marks.copy()
        word_ids = self._words.dictionary_encode().indices.to_numpy()
        tokens[self._positions] = (
            self._slots[self._block_of_word] * len(word_ids) + word_ids
        )
        repeats = RepeatedSubstrings(tokens, self._lengths)
        content_ids = np.unique(self.editions, return_inverse=True)[1][
            self._page_of_block
        ][self._block_of_token]
        is_local_repeat = np.zeros(len(tokens), bool)
        is_local_repeat[repeats.starts[repeats.spread(content_ids) > 1]] = True
        return is_local_repeat[self._starts] | _is_in(
            self.hashes, get_response_keys(mail, "windows")
        )

    def _cover(self, window_mask: np.ndarray) -> np.ndarray:
        starts = self._starts[window_mask]
        return cover(starts, starts + self._lengths[starts], len(self._marks))[
            self._positions
        ]

    def _per_block(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._block_of_word[mask], minlength=len(self._sizes))
