"""Corpus word counts, used as a unigram baseline for language models and to speed up encoding.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The most frequent words are
broadcast with their counts and subword ids. Tasks therefore only encode rare words, and the join that looks up their
counts has no hot keys.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from staymix.functions import exprs
from staymix.llm.batches import (
    Batches,
    iter_chunks,
    tokenize_lowercase,
    lengths_to_offsets,
)
from staymix.llm.subwords import SubwordTokenizer, pack_ids
from staymix.sources.scratch import materialize

SMOOTHING = 0.1
COMMON_WORDS = 500_000

# End-of-text token. It is whitespace, so it can't collide with a word.
_END_TOKEN = " "
_COMMON_WORD_BYTES = 64
_CHUNK_BYTES = 2**23
_ENCODED_DDL = (
    "ids BINARY, n_words BIGINT, common_gain DOUBLE, rare_words ARRAY<STRING>"
)


@dataclass(frozen=True)
class WordCounts:
    """Counts of ``common`` and ``rare`` words, plus the numbers of end-of-text, total and distinct tokens."""

    common: pa.Table
    rare: DataFrame
    ends: int
    tokens: int
    distinct: int

    def encode(self, texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
        """Replace ``text`` with its packed subword ``ids`` and the columns that ``with_base_score`` requires."""
        words = self.common["word"].combine_chunks()
        gains = _log_prob_gain(self.common["count"].to_numpy())
        broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
            (ranks, words, gains, SubwordTokenizer(ranks).spell(words))
        )

        def encode_partition(batches: Batches) -> Batches:
            subword_ranks, *common_vocab = broadcast_vocab.value
            tokenizer = SubwordTokenizer(subword_ranks)
            return (
                _encode_batch(chunk, tokenizer, *common_vocab)
                for chunk in iter_chunks(batches, "text", _CHUNK_BYTES)
            )

        return texts.mapInArrow(
            encode_partition,
            StructType([*texts.drop("text").schema, *StructType.fromDDL(_ENCODED_DDL)]),
        )

    def with_base_score(self, encoded: DataFrame) -> DataFrame:
        """Add ``n_tokens, n_known, train_tokens`` and ``base_score``, the smoothed log10 probability of the tokens.

        Requires a ``row_key`` column. Scans ``rare_words`` twice and the other columns once.
        """
        unique_texts = encoded.select("row_key", "rare_words").dropDuplicates(
            ["row_key"]
        )
        matched_words = unique_texts.selectExpr(
            "row_key", "explode(rare_words) AS word"
        ).join(self.rare, "word")
        agg_exprs = exprs(
            "count(*) AS known", f"sum(log10(1 + count / {SMOOTHING}D)) AS gain"
        )
        rare_stats = matched_words.groupBy("row_key").agg(*agg_exprs)
        oov_log_prob = float(
            np.log10(SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1)))
        )
        common_stats = encoded.withColumn(
            "common_words", expr("n_words - size(rare_words)")
        ).drop("rare_words")
        score_columns = {
            "n_tokens": col("n_words") + 1,
            "n_known": expr("common_words + coalesce(known, 0)") + int(self.ends > 0),
            "train_tokens": lit(self.tokens).cast("long"),
            "base_score": expr(
                f"(n_words + 1) * {oov_log_prob!r}D + common_gain + coalesce(gain, 0)"
            )
            + _log_prob_gain(self.ends),
        }
        scored = common_stats.join(rare_stats, "row_key", "left").withColumns(
            score_columns
        )
        return scored.drop("n_words", "common_words", "common_gain", "known", "gain")


def count_words(texts: DataFrame, max_common_words: int = COMMON_WORDS) -> WordCounts:
    """Compute exact token counts, classifying at most ``max_common_words`` short, frequent words as common."""
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word STRING, count BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    # Safe to collect: counts that sum to N have fewer than sqrt(2N) distinct values.
    histogram = (
        counts.groupBy("count")
        .agg(*exprs("count(*)", f"count_if(word = '{_END_TOKEN}')"))
        .toArrow()
    )
    frequencies, num_words, end_flags = (
        column.to_numpy()
        for column in histogram.sort_by([("count", "descending")]).columns
    )
    max_rare_count = int(
        frequencies[np.cumsum(num_words) > max_common_words].max(initial=0)
    )
    is_common = (
        f"count > {max_rare_count} AND octet_length(word) <= {_COMMON_WORD_BYTES}"
    )
    common = counts.filter(f"{is_common} AND word != '{_END_TOKEN}'").toArrow()
    rare = counts.filter(f"NOT ({is_common})")
    return WordCounts(
        common,
        rare,
        int(frequencies @ end_flags),
        int(frequencies @ num_words),
        int(num_words.sum()),
    )


def _log_prob_gain(count: np.ndarray | int) -> np.ndarray:
    """Return a token's log10 probability minus that of an out-of-vocabulary token."""
    return np.log10(1 + count / SMOOTHING)


def _count_tokens(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        words, _ = tokenize_lowercase(chunk["text"])
        yield pa.record_batch(
            {"word": words.dictionary, "count": np.bincount(words.indices.to_numpy())}
        )
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(chunk)]})


def _encode_batch(
    chunk: pa.RecordBatch,
    tokenizer: SubwordTokenizer,
    common_words: pa.Array,
    gains: np.ndarray,
    subword_ids: pa.Array,
) -> pa.RecordBatch:
    words, row_indices = tokenize_lowercase(chunk["text"])
    # Build the hash table from the chunk's vocabulary, which is smaller than the common vocabulary.
    chunk_indices = pc.index_in(common_words, words.dictionary).fill_null(-1).to_numpy()
    vocab_indices = np.full(len(words.dictionary), -1)
    vocab_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
        chunk_indices >= 0
    )
    rare_words = words.dictionary.filter(vocab_indices < 0)
    vocab_indices[vocab_indices < 0] = len(common_words) + np.arange(len(rare_words))
    word_ids = vocab_indices.take(words.indices.to_numpy())
    words_per_row = np.bincount(row_indices, minlength=len(chunk))
    rare_positions = np.flatnonzero(word_ids >= len(common_words))
    rare_offsets = lengths_to_offsets(
        np.bincount(row_indices[rare_positions], minlength=len(chunk))
    ).astype(np.int32)
    encoded_columns = {
        "ids": pack_ids(
            pa.concat_arrays([subword_ids, tokenizer.spell(rare_words)]).take(word_ids),
            words_per_row,
        ),
        "n_words": words_per_row,
        "common_gain": np.bincount(
            row_indices, np.pad(gains, (0, len(rare_words))).take(word_ids), len(chunk)
        ).astype(np.float64),
        "rare_words": pa.ListArray.from_arrays(
            rare_offsets, rare_words.take(word_ids[rare_positions] - len(common_words))
        ),
    }
    return pa.record_batch(
        {name: chunk[name] for name in chunk.column_names if name != "text"}
        | encoded_columns
    )
