"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Every document starts with one expected copy out of ``max_copies``. Among all solutions that meet each source's target
word count, the one with minimum relative entropy to that prior multiplies the odds of a copy by ``exp(tilt * size)``.
The tilts are the variables of the convex dual, one per source. Each Newton step aggregates the dual's gradient and
Hessian over the corpus in Spark. The Hessian is diagonal because each document has exactly one source.

Rates are then rounded by Pareto sampling (Rosén, 1997): every document gets the integer part of its rate, and one extra
copy is assigned in weighted random order until the source's target is met. The cutoff in that order is computed from
histograms, so no source is ever sorted in a single task and applying a mix requires no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from staymix.functions import PRECEDING_ROWS_FRAME, evaluate_once, exprs
from staymix.llm.tables import read_corpus
from staymix.sources.scratch import materialize

MAX_COPIES = 3
MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float]

# At this tilt the rate saturates at max_copies or zero, within floating-point precision, even for a one-word document.
_MAX_TILT = 50.0
_TOLERANCE = 1e-4
_MAX_STEPS = 100
# A document's sampling priority has this many digits in this radix. The cutoff is found one digit at a time.
_DIGITS, _RADIX = 3, 1024


@dataclass(frozen=True)
class MixPlan:
    """A solved mix: the input documents' sizes (``sized``) and one row of ``settings`` per source."""

    sized: DataFrame
    settings: DataFrame
    max_copies: int
    seed: int

    def allotment(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, rate, copies`` for each row in the plan."""
        allocation_df = self._with_copies(self.sized)
        return allocation_df.select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Resample the planned documents, emitting each row once per allocated copy and preserving all columns."""
        df = documents.selectExpr(
            "struct(*) AS row", "source", _size_and_random_expr(self.seed)
        )
        return (
            self._with_copies(df)
            .selectExpr("row", "explode(array_repeat(0, copies))")
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        ranked_df = _with_sampling_priority(
            _join_source_values(df, self.settings), self.max_copies
        )
        return ranked_df.withColumn(
            "copies", expr("IF(weight > 0, int(rate) + int(place < cut), 0)")
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated across sources by weight.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources present, passed in
    code point order with null last. Sources without a weight are excluded. No document is sampled more than
    ``max_copies`` times, and any shortfall in one source is redistributed to the others. Each source ends up within
    half a document of its target.

    A null source is treated as its own source. A null or empty text has size 0 and is kept once. Rows with the same id
    and text get the same number of copies, so they are rounded as one document. Empty input yields an empty mix.
    Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    if max_copies < 2:
        raise ValueError("balancing needs room for at least two copies of a document")
    sizes_df = materialize(
        documents.selectExpr("doc_id", "source", _size_and_random_expr(seed)), "sizes"
    )
    histogram_df = materialize(
        sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words")),
        "size-histogram",
    )
    totals = dict(histogram_df.groupBy("source").sum("words").take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    sources = _SourceIndex(
        documents.sparkSession,
        sorted(totals, key=lambda source: (source is None, source)),
    )
    weights_by_source = weights(sources.names) if callable(weights) else weights
    weight = np.array(
        [weights_by_source.get(name, 0) for name in sources.names], np.float64
    )
    if not np.all(np.isfinite(weight) & (weight >= 0)):
        raise ValueError("weights must be finite and not negative")
    size = np.array([totals[name] for name in sources.names], np.int64)
    target = allocate_capped_shares(share * size.sum(), weight, max_copies * size)
    tilt = _solve_dual(histogram_df, sources, size, target, max_copies)
    cutoff = _find_cutoffs(
        _with_sampling_priority(
            _join_source_values(sizes_df, sources.table(tilt=tilt)), max_copies
        ),
        sources,
        target,
    )
    settings_df = sources.table(
        source_size=size, weight=weight, target=target, tilt=tilt, cut=cutoff
    )
    return MixPlan(sizes_df, settings_df, max_copies, seed)


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing the excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        shares[active] = (
            (total - shares[~active].sum()) * weights[active] / weights[active].sum()
        )
        if not (exceeds_cap := shares > caps).any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        active &= ~exceeds_cap
    return shares


def cycling_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle([1, 2, 3])))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in ``data_dir`` using cycling source weights."""
    allocation_df = plan_mix(
        read_corpus(spark, data_dir, "documents"), cycling_weights
    ).allotment()
    return allocation_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


@dataclass(frozen=True)
class _SourceIndex:
    """Converts per-source values between NumPy arrays and Spark DataFrames."""

    spark: SparkSession
    names: list[str | None]

    def table(self, **columns: np.ndarray) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"its_source": pa.array(self.names, pa.string()), **columns})
        )

    def gather(self, df: DataFrame, *aggregates: str) -> np.ndarray:
        """Aggregate by source and collect one array per aggregate, with zeros for sources that have no rows."""
        by_source = {
            source: values
            for source, *values in df.groupBy("source")
            .agg(*exprs(*aggregates))
            .collect()
        }
        values = [by_source.get(name, [0] * len(aggregates)) for name in self.names]
        return np.array(values, np.float64).reshape(-1, len(aggregates)).T


def _size_and_random_expr(seed: int) -> str:
    """Build SQL for a document's word count and a deterministic pseudorandom value strictly between 0 and 1."""
    return evaluate_once(
        size=r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+'))",
        draw=f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {2**52}",
    )


def _join_source_values(df: DataFrame, source_values_df: DataFrame) -> DataFrame:
    return df.join(broadcast(source_values_df), expr("source <=> its_source")).drop(
        "its_source"
    )


def _with_rate(df: DataFrame, max_copies: int) -> DataFrame:
    return df.withColumn(
        "rate", expr(f"{max_copies} / (1 + {max_copies - 1} * exp(-tilt * size))")
    )


def _with_sampling_priority(df: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` and ``place``, the priority for an extra copy (lowest first). Integer rates never get one."""
    reject_weight = "draw * (1 - rate % 1)"
    accept_weight = "(1 - draw) * (rate % 1)"
    priority_expr = f"floor({reject_weight} / ({reject_weight} + {accept_weight}) * {_RADIX**_DIGITS})"
    return _with_rate(df, max_copies).withColumn("place", expr(priority_expr))


def _solve_dual(
    histogram_df: DataFrame,
    sources: _SourceIndex,
    size: np.ndarray,
    target: np.ndarray,
    max_copies: int,
) -> np.ndarray:
    """Solve for the tilts with Newton's method, falling back to bisection when a step would leave the bracket."""
    tilt = np.select(
        [target <= 0, target >= max_copies * size], [-_MAX_TILT, _MAX_TILT], 0.0
    )
    low = np.full_like(tilt, -_MAX_TILT)
    high = np.full_like(tilt, _MAX_TILT)
    for _ in range(_MAX_STEPS):
        rates_df = _with_rate(
            _join_source_values(histogram_df, sources.table(tilt=tilt)), max_copies
        )
        sums = sources.gather(
            rates_df,
            "sum(words * rate)",
            f"sum(words * rate * (1 - rate / {max_copies}) * size)",
        )
        # Rounding to single precision masks differences in summation order, so reruns take the same steps.
        expected, curvature = sums.astype(np.float32)
        gradient = expected - target
        unconverged = np.abs(gradient) > _TOLERANCE * np.maximum(target, 1)
        if not unconverged.any():
            return tilt
        low = np.where(gradient < 0, tilt, low)
        high = np.where(gradient > 0, tilt, high)
        newton = tilt - gradient / np.maximum(curvature, 1e-30)
        tilt = np.where(
            unconverged,
            np.where((low < newton) & (newton < high), newton, (low + high) / 2),
            tilt,
        )
    raise ArithmeticError(f"the mix didn't converge in {_MAX_STEPS} steps")


def _find_cutoffs(
    ranked_df: DataFrame, sources: _SourceIndex, target: np.ndarray
) -> np.ndarray:
    """Find the priority cutoff for extra copies that brings each source closest to its target."""
    shortfall = target - sources.gather(ranked_df, "sum(int(rate) * size)")[0]
    cutoff = np.zeros(len(target), np.int64)
    prefix_sum_expr = f"coalesce(sum(words) OVER (PARTITION BY source ORDER BY digit {PRECEDING_ROWS_FRAME}), 0)"
    for step in (_RADIX**power for power in reversed(range(_DIGITS))):
        candidates_df = _join_source_values(
            ranked_df, sources.table(cut=cutoff, missing=shortfall)
        )
        candidates_df = candidates_df.filter(
            f"place >= cut AND place < cut + {step * _RADIX}"
        )
        bins = candidates_df.groupBy(
            *exprs("source", "missing", f"(place - cut) DIV {step} AS digit")
        )
        bins = bins.agg(F.sum("size").alias("words"))
        eligible_bins = bins.withColumn("before", expr(prefix_sum_expr)).filter(
            "before <= missing"
        )
        digit, words_before, words_at_cutoff = sources.gather(
            eligible_bins, "max(digit)", "max(before)", "max_by(words, digit)"
        )
        cutoff = cutoff + step * digit.astype(np.int64)
        shortfall = shortfall - words_before
    return cutoff + (2 * shortfall > words_at_cutoff)
