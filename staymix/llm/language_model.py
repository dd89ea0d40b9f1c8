"""Score texts with a causal self-attention model trained on the corpus itself.

Texts are tokenized into subword ids once. Training runs for one epoch, split into a few rounds of local updates and
parameter averaging: each task trains a replica of the broadcast weights on its partition of the round's data, and Spark
averages the replicas, weighted by token count. Tasks are stateless between rounds, so failed ones are simply retried.

The model's symbols are the most frequent subwords. A rarer subword maps to the symbol of a similarly spelled one, and
the symbol's probability is divided in proportion to training counts, so every id has a probability and they sum to one.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from staymix.llm.attention import Adam, Architecture, ForwardPass, split_into_windows
from staymix.llm.batches import (
    Batches,
    iter_chunks,
    lengths_to_offsets,
    iter_text_slices,
    sum_vectors,
)
from staymix.llm.subwords import (
    BOUNDARY,
    ID_COUNT,
    read_ranks,
    build_symbol_mapping,
    unpack_ids,
)
from staymix.llm.tables import in_fold, select_keyed_texts, read_corpus
from staymix.llm.unigram import count_words
from staymix.session import configured
from staymix.sources.parquet import write_table
from staymix.sources.scratch import create_scratch_folder

OVERLAP = 4

# Exclusive upper bound of each round's hash buckets of training texts. Early rounds are short to limit replica drift.
_ROUND_ENDS = (1, 4, 16, 64)
# Batch size warmup, one window at a time: early training gains more from frequent updates than from accurate gradients.
_FIRST_BATCH = 32
_FULL_BATCH = 250
_STEPS_PER_WINDOW = 16
_LEARNING_RATE, _STEADY_STEPS = 0.05, 100
_PSEUDOCOUNT = 0.01
_CHUNK_BYTES = 2**22
_SCORING_BATCH_SIZE = 1000
# Small Arrow batches limit worker memory, and a concurrent file writer per round avoids a sort on write.
_LOW_MEMORY_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.maxConcurrentOutputFileWriters": "6",
}


@dataclass(frozen=True)
class LanguageModel:
    """Model ``weights`` after ``steps`` updates, with each id's symbol and its log probability given that symbol."""

    architecture: Architecture
    weights: np.ndarray
    symbol_of: np.ndarray
    log_share: np.ndarray
    steps: float = 0.0

    def score(self, ids: Column | str = "ids", overlap: int = OVERLAP) -> Column:
        """Return the log10 probability of a text's packed subword ids, including the end-of-text token.

        Windows overlap by ``overlap`` tokens, so every token is scored once and with at least that much context.
        """
        if not 0 <= overlap < self.architecture.context:
            raise ValueError("the overlap must be shorter than the context")

        @arrow_udf("double")
        def log10_probability(packed_ids: pa.Array) -> pa.Array:
            log_probs = [
                self._log_likelihoods(packed_ids[span], overlap)
                for span in iter_text_slices(packed_ids, _CHUNK_BYTES)
            ]
            return pa.array(np.concatenate(log_probs) / math.log(10))

        return log10_probability(ids)

    def _log_likelihoods(self, packed_ids: pa.Array, overlap: int) -> np.ndarray:
        ids, lengths = unpack_ids(packed_ids)
        windows = split_into_windows(
            self.symbol_of.take(ids), lengths, self.architecture.context, overlap
        )
        weights = self.architecture.unpack(self.weights)
        batches = (
            slice(start, start + _SCORING_BATCH_SIZE)
            for start in range(0, len(windows.owners), _SCORING_BATCH_SIZE)
        )
        window_log_probs = np.concatenate(
            [
                ForwardPass(weights, windows.take(batch_slice)).log_likelihoods()
                for batch_slice in batches
            ]
        )
        log_share_sums = (
            np.add.reduceat(self.log_share.take(ids), lengths_to_offsets(lengths)[:-1])
            - self.log_share[BOUNDARY]
        )
        return np.bincount(windows.owners, window_log_probs) + log_share_sums


def train_language_model(
    texts: DataFrame,
    ranks: dict[bytes, int],
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``ids`` of rows with a non-null ``round``. If there are none, the model is roughly uniform."""
    counts = (
        sum_vectors(
            texts.filter("round IS NOT NULL").select("ids"), _count_ids, ID_COUNT
        )
        + _PSEUDOCOUNT
    )
    symbol_of = build_symbol_mapping(ranks, counts, architecture.symbols)
    symbol_counts = np.bincount(symbol_of, counts, architecture.symbols)
    weights = architecture.initial(symbol_counts / symbol_counts.sum(), seed)
    model = LanguageModel(
        architecture, weights, symbol_of, np.log(counts / symbol_counts[symbol_of])
    )
    for round_index in range(len(_ROUND_ENDS)):
        model = _train_round(
            model, texts.filter(col("round") == round_index).select("ids"), seed
        )
    return model


def score_texts(
    documents: DataFrame,
    training: Column,
    vocabulary: str | None = None,
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> DataFrame:
    """Train on the documents matching the ``training`` predicate and return every row's log10 probability as ``score``.

    The output also has ``doc_id``, ``held_out``, ``n_subwords`` and the columns of ``WordCounts.with_base_score``.
    Texts are never truncated, and a null or empty text is scored as just the end-of-text token. Duplicate rows are
    kept in both training and the output. Other input columns are ignored, and empty input returns no rows. For
    ``vocabulary``, see ``read_ranks``.
    """
    spark = documents.sparkSession
    ranks = read_ranks(vocabulary)
    texts = select_keyed_texts(documents, training.alias("trained"))
    bucket_expr = f"pmod(xxhash64({seed}, row_key), {_ROUND_ENDS[-1]})"
    round_cases = " ".join(
        f"WHEN trained AND {bucket_expr} < {end} THEN {round_index}"
        for round_index, end in enumerate(_ROUND_ENDS)
    )
    with configured(spark, _LOW_MEMORY_CONF):
        word_counts = count_words(texts.filter("trained"))
        encoded = word_counts.encode(
            texts.selectExpr("row_key", "text", f"CASE {round_cases} END AS round"),
            ranks,
        )
        encoded = write_table(
            encoded, create_scratch_folder(spark, "subwords"), "round"
        )
        model = train_language_model(encoded, ranks, architecture, seed)
    scored = encoded.withColumns(
        {"score": model.score(), "n_subwords": expr("length(ids) DIV 2 - 1")}
    ).drop("ids")
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    ]
    return word_counts.with_base_score(scored).selectExpr(
        "row_key.doc_id", "round IS NULL AS held_out", *metric_columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document in ``data_dir`` with the attention and word unigram models, holding out one of ten folds."""
    return score_texts(
        read_corpus(spark, data_dir, "documents"), training=~in_fold(0, folds=10)
    )


def _count_ids(batches: Batches) -> np.ndarray:
    counts = np.zeros(ID_COUNT)
    for chunk in iter_chunks(batches, "ids", _CHUNK_BYTES):
        counts += np.bincount(unpack_ids(chunk["ids"])[0], minlength=ID_COUNT)
        counts[BOUNDARY] -= len(chunk)
    return counts


def _train_round(model: LanguageModel, texts: DataFrame, seed: int) -> LanguageModel:
    architecture = model.architecture

    def train_replica(batches: Batches) -> np.ndarray:
        flat_weights = model.weights.copy()
        flat_gradients = np.empty_like(model.weights)
        weights = architecture.unpack(flat_weights)
        gradients = architecture.unpack(flat_gradients)
        optimiser = Adam(flat_weights)
        rng = np.random.default_rng(seed)
        token_count = 0
        for chunk in iter_chunks(batches, "ids", _CHUNK_BYTES):
            ids, lengths = unpack_ids(chunk["ids"])
            windows = split_into_windows(
                model.symbol_of.take(ids), lengths, architecture.context, overlap=0
            )
            windows, batch_start = windows.shuffled(rng), 0
            while batch_start < len(windows.owners):
                steps = model.steps + optimiser.steps
                batch_slice = slice(
                    batch_start,
                    batch_start
                    + min(_FIRST_BATCH + int(steps / _STEPS_PER_WINDOW), _FULL_BATCH),
                )
                ForwardPass(weights, windows.take(batch_slice)).backpropagate(gradients)
                optimiser.step(
                    flat_gradients,
                    _LEARNING_RATE / math.sqrt(1 + steps / _STEADY_STEPS),
                )
                batch_start = batch_slice.stop
            token_count += len(ids)
        return token_count * np.concatenate(
            [[1, optimiser.steps], optimiser.average], dtype=np.float64
        )

    weighted_sums = sum_vectors(texts, train_replica, 2 + len(model.weights))
    if not weighted_sums[0]:
        return model
    return replace(
        model,
        weights=(weighted_sums[2:] / weighted_sums[0]).astype(np.float32),
        steps=model.steps + float(weighted_sums[1] / weighted_sums[0]),
    )
