"""A quality classifier: Gaussian kernel ridge regression over document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel, so training needs only fixed-size normal
equations, which are accumulated per partition. Ridge scores are calibrated to probabilities by isotonic regression on
the leave-one-out scores of the training rows, which ridge regression gives in closed form.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from staymix.llm.batches import Batches, sum_vectors, to_utf8_bytes
from staymix.llm.labels import MAX_LABELS, sample_labelled_documents
from staymix.llm.tables import in_fold, read_corpus
from staymix.sources.scratch import materialize

MIN_QUALITY_SCORE = 0.7
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "capitals",
    "digits",
    "pauses",
    "symbols",
    "stutters",
    "repeated_words",
    "repeated_triples",
    "commonest_word",
    "repeated_lines",
)

_PAUSE_PUNCTUATION = ".,;:"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PAUSE_PUNCTUATION
)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PAUSE_PUNCTUATION,
    _SYMBOLS,
)
_BYTE_CLASSES = np.array(
    [[chr(code) in chars for code in range(256)] for chars in _CHARACTER_CLASSES],
    np.float64,
)
# Smoothing terms added to ratio denominators, so a single symbol can't make a short text look low quality.
_PADDING_BYTES, _PADDING_WORDS = 50, 10
_MIN_STDDEV = 0.05
# Ridge scores are calibrated in these bins. The first and last bins are unbounded.
_BIN_EDGES = np.linspace(-0.5, 1.5, 401)


def text_statistics(text: bytes) -> list[float]:
    """Compute the language-agnostic ``STATISTICS`` over a full UTF-8 text. All are zero for an empty text."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    smoothed_length = len(words) + _PADDING_WORDS
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / max(len(words), 1)),
        math.log1p(len(words) / max(len(lines), 1)),
        *class_counts / (len(text) + _PADDING_BYTES),
        sum(map(operator.eq, words, words[1:])) / smoothed_length,
        (len(words) - len(word_counts)) / smoothed_length,
        (max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))))
        / smoothed_length,
        max(word_counts.values(), default=0) / smoothed_length,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate one plus a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``count`` frequencies for a kernel with per-statistic standard deviations ``scale``."""
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal((len(centre), count))
            / scale[:, None],
        )

    @property
    def width(self) -> int:
        """The number of features: a cosine and a sine for each frequency, plus an intercept."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            self.frequencies.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with a monotonic calibration of scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, based only on its full content. Null counts as empty."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features(_statistics_matrix(texts)) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).round(6)
            )

        return predict_quality(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    num_frequencies: int = 128,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit ``labels.quality`` on the texts of at most ``max_labels`` labelled ids; see ``sample_labelled_documents``.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Documents are not deduplicated. If all
    labels are equal, every text gets that label as its score. If there are no labels, every text scores 1.
    """
    statistics_udf = arrow_udf(_statistics_column, "array<double>")
    train_df = sample_labelled_documents(documents, labels, "quality", max_labels)
    # Sampling leaves few rows per partition. Rebalance so that each partial aggregate covers many rows.
    train_df = materialize(
        train_df.select(statistics_udf("text").alias("statistics"), "label").hint(
            "rebalance"
        ),
        "examples",
    )
    mean, stddev = _compute_mean_and_stddev(train_df)
    features = FourierFeatures.draw(
        mean, bandwidth * np.maximum(stddev, _MIN_STDDEV), num_frequencies, seed
    )
    gram, correlations = _build_normal_equations(train_df, features)
    # Invert by eigendecomposition: the threaded LU factorisation in some OpenBLAS versions hangs after a fork.
    inverse = np.linalg.pinv(gram + l2_penalty * np.eye(features.width), hermitian=True)
    weights = inverse @ correlations
    return QualityModel(
        features,
        weights,
        *fit_isotonic_curve(
            *_bin_leave_one_out_scores(train_df, features, inverse, weights)
        )
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the documents that score at least ``min_score``, preserving all columns. Requires no shuffle."""
    return documents.filter(model.score() >= min_score)


def fit_isotonic_curve(
    counts: np.ndarray, positives: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on per-bin row counts, positive counts and score sums.

    Returns each pool's mean score and positive rate, both in increasing order.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, scores])[counts > 0]:
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, positives, scores = np.transpose(pools or [np.ones(3)])
    return scores / counts, positives / counts


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labels in ``data_dir``, holding out one of four folds."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality(read_corpus(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and predicted label for each document in ``data_dir``."""
    score = fit_corpus_quality_model(spark, data_dir).score().alias("score")
    scored_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def _is_held_out() -> Column:
    return in_fold(2, folds=4)


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(text) for text in to_utf8_bytes(texts)]).reshape(
        -1, len(STATISTICS)
    )


def _statistics_column(texts: pa.Array) -> pa.Array:
    return pa.array(_statistics_matrix(texts).tolist(), pa.list_(pa.float64()))


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS)),
        batch["label"].to_numpy(),
    )


def _compute_mean_and_stddev(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population standard deviation of each statistic."""
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    moments = train_df.select(*map(avg, columns), *map(stddev_pop, columns)).first()
    mean, stddev = np.array([moment or 0.0 for moment in moments]).reshape(2, -1)
    return mean, stddev


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    shape = (features.width, features.width + 1)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for statistics, labels in map(_unpack, batches):
            design = features(statistics)
            sums += design.T @ np.column_stack([design, labels])
        return sums

    sums = sum_vectors(train_df, aggregate_partition, math.prod(shape)).reshape(shape)
    return sums[:, :-1], sums[:, -1]


def _bin_leave_one_out_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Bin rows by leave-one-out score and return each bin's row count, positive count and score sum."""
    num_bins = len(_BIN_EDGES) + 1

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros((3, num_bins))
        for statistics, labels in map(_unpack, batches):
            design = features(statistics)
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            scores = (design @ weights - leverage * labels) / (1 - leverage)
            bin_indices = np.searchsorted(_BIN_EDGES, scores)
            sums += [
                np.bincount(bin_indices, values, num_bins)
                for values in (None, labels, scores)
            ]
        return sums

    return sum_vectors(train_df, aggregate_partition, 3 * num_bins).reshape(3, num_bins)
