"""Toxicity scoring with a weighted lexicon.

Texts and terms are normalized so that homoglyphs, accents and digits can't obfuscate a word. One Aho-Corasick automaton
then finds all terms and exception phrases in a single pass. A term matches whole words, or word prefixes if it ends in
``*``. Matches inside an exception phrase are ignored. The summed weights are normalized by text length.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, exp, expr, floor

from staymix.functions import exprs
from staymix.llm.batches import Batches, iter_chunks
from staymix.llm.folding import TextNormalizer
from staymix.llm.labels import MAX_LABELS, sample_labelled_documents
from staymix.llm.tables import in_fold, read_corpus
from staymix.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.5
MAX_TERMS = 100_000

# Seed list of common English insults. Less ambiguous terms have higher weights.
SEED_TERMS = {
    **dict.fromkeys(
        [
            "asshole",
            "cretin",
            "dumbass",
            "idiot",
            "imbecile",
            "kill yourself",
            "moron",
            "scumbag",
        ],
        1.0,
    ),
    **dict.fromkeys(
        ["bastard", "dumb", "jerk", "loser", "scum", "shut up", "stupid"], 0.5
    ),
}
# Harmless phrases that contain an insulting word.
SEED_EXCEPTIONS = (
    "bastard file",
    "circus clown",
    "clean and jerk",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Added to each text's word count so that a mild term can't dominate the score of a short text.
_PADDING_WORDS = 50
# Training assumptions: the prior odds that a word is abusive, and the fraction of its texts labelled toxic if it is.
_PRIOR_ODDS, _ABUSIVE_PRECISION = 1e-4, 0.95
_LEAST_WEIGHT, _LONGEST_TERM = 0.2, 64
# Length range of candidate stems, and the minimum number of distinct words from toxic texts that must share a stem.
_SHORTEST_STEM = 4
_LONGEST_STEM = 8
_STEM_WORDS = 3
_CHUNK_BYTES = 2**24
_TERM_COUNTS_SCHEMA = pa.schema(
    {"term": pa.string(), "context": pa.int64(), "texts": pa.int64()}
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms``, the ``exceptions`` that suppress their matches, and the weight per word that scores 0.5."""

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = SEED_EXCEPTIONS
    toxic_density: float = 0.002

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 that depends only on the full text. Null and empty texts score 0."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _Matcher(self.terms, self.exceptions)
            for texts in batches:
                densities = (matcher.density(text.as_py() or "") for text in texts)
                yield pa.array(
                    [density / (density + self.toxic_density) for density in densities],
                    pa.float64(),
                )

        return toxicity(text)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon | None = None,
    max_labels: int = MAX_LABELS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict ``labels.toxic``, in any language, and fit its threshold.

    Trains on the texts of at most ``max_labels`` labelled ids (see ``sample_labelled_documents``) and adds the top
    ``max_terms`` terms by weight. A term's weight is its precision times the probability that its association with
    toxic texts is not due to chance. Occurrences with the same neighbouring words count once towards that probability,
    so duplicates of a toxic text don't inflate the weights of its harmless words. Returns the base lexicon unchanged
    unless there are both toxic and clean examples.
    """
    base_lexicon = base_lexicon or Lexicon()
    examples = materialize(
        sample_labelled_documents(documents, labels, "toxic", max_labels), "examples"
    )
    agg_exprs = exprs(
        "count(DISTINCT context) AS contexts",
        "sum(texts) AS texts",
        "sum(IF(context IS NULL, texts, 0)) AS clean",
    )
    occurrences = examples.mapInArrow(
        _count_term_occurrences, "term STRING, context BIGINT, texts BIGINT"
    )
    word_counts = materialize(
        occurrences.groupBy("term").agg(*agg_exprs), "labelled-words"
    )
    clean_share = word_counts.selectExpr("sum(clean) / sum(texts)").first()[0]
    if clean_share in (None, 0, 1):
        return base_lexicon
    log_odds = (
        math.log(_PRIOR_ODDS)
        + col("contexts") * math.log(_ABUSIVE_PRECISION / (1 - clean_share))
        + col("clean") * math.log((1 - _ABUSIVE_PRECISION) / clean_share)
    )
    weight = (expr("1 - clean / texts") / (1 + exp(-log_odds))).alias("weight")
    weighted = (
        word_counts.unionByName(_aggregate_by_stem(word_counts))
        .filter(F.length("term") <= _LONGEST_TERM)
        .select("term", weight)
    )
    learned_terms = dict(
        weighted.filter(col("weight") >= _LEAST_WEIGHT)
        .orderBy(desc("weight"), "term")
        .take(max_terms)
    )
    terms = learned_terms | {
        term: max(base_weight, learned_terms.get(term, 0))
        for term, base_weight in base_lexicon.terms.items()
    }
    return _fit_threshold(replace(base_lexicon, terms=terms), examples)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, holding out one of five label folds from training."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    lexicon = learn_lexicon(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), lexicon.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


class _Matcher:
    """Aho-Corasick matcher for a lexicon. Spaces in patterns mark word boundaries, and exceptions have weight None."""

    def __init__(self, terms: Mapping[str, float], exceptions: Sequence[str]):
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        # If phrases normalize to the same pattern, the last one added is kept: an exception, or the highest weight.
        for phrase, weight in [
            *sorted(terms.items(), key=lambda item: item[1]),
            *dict.fromkeys(exceptions).items(),
        ]:
            if words := self._folder.fold(phrase).split():
                pattern = " ".join(
                    ["", *words] if phrase.endswith("*") else ["", *words, ""]
                )
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the matched weight per word, ignoring exceptions and taking the highest weight per start offset."""
        normalized = f" {self._folder.fold(text)} "
        matches = list(self._automaton.iter(normalized)) if len(self._automaton) else []
        exception_ends, max_weights = {}, {}
        for end, (length, weight) in matches:
            if weight is None:
                exception_ends.update(dict.fromkeys(range(end - length, end), end))
        for end, (length, weight) in matches:
            if exception_ends.get(end - length, -1) < end:
                max_weights[end - length] = max(
                    weight, max_weights.get(end - length, 0)
                )
        return (
            sum(max_weights.values()) / (len(normalized.split()) + _PADDING_WORDS)
            if max_weights
            else 0.0
        )


def _aggregate_by_stem(word_counts: DataFrame) -> DataFrame:
    """Sum word counts by shared prefix, returning each prefix as a ``prefix*`` wildcard term."""
    lengths_expr = f"explode(sequence({_SHORTEST_STEM}, least(length(term), {_LONGEST_STEM}))) AS letters"
    exploded = word_counts.filter(F.length("term") >= _SHORTEST_STEM).selectExpr(
        "*", lengths_expr
    )
    sums = (F.sum(name).alias(name) for name in ("contexts", "texts", "clean"))
    stems = exploded.groupBy(expr("concat(left(term, letters), '*') AS term"))
    return (
        stems.agg(*sums, expr("count_if(contexts > 0) AS forms"))
        .filter(f"forms >= {_STEM_WORDS}")
        .drop("forms")
    )


def _fit_threshold(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Tune ``toxic_density`` to minimize misclassified examples, breaking ties by the smallest adjustment."""
    percent = floor(100 * lexicon.score()).alias("percent")
    histogram = (
        examples.select(percent, "label").groupBy("percent", "label").count().collect()
    )

    def count_errors(threshold: int) -> int:
        return sum(
            count
            for percent, label, count in histogram
            if (percent >= threshold) != label
        )

    best_threshold = min(
        range(1, 100),
        key=lambda threshold: (count_errors(threshold), abs(threshold - 50)),
    )
    return replace(
        lexicon,
        toxic_density=lexicon.toxic_density * best_threshold / (100 - best_threshold),
    )


def _count_term_occurrences(batches: Batches) -> Batches:
    """Count texts per word and context. The context is a hash of the neighbouring words, or null for clean texts."""
    normalizer = TextNormalizer()
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        clean_counts, toxic_counts = Counter(), Counter()
        for text, label in zip(chunk["text"], chunk["label"].to_pylist()):
            words = normalizer.fold(text.as_py()).split()
            if label:
                neighbours = dict(zip(words, zip(["", *words], [*words[1:], ""])))
                toxic_counts.update(
                    (word, zlib.crc32(" ".join(pair).encode()))
                    for word, pair in neighbours.items()
                )
            else:
                clean_counts.update(set(words))
        yield pa.record_batch(
            [
                list(clean_counts),
                pa.nulls(len(clean_counts), pa.int64()),
                list(clean_counts.values()),
            ],
            _TERM_COUNTS_SCHEMA,
        )
        if toxic_counts:
            yield pa.record_batch(
                [*map(list, zip(*toxic_counts)), list(toxic_counts.values())],
                _TERM_COUNTS_SCHEMA,
            )
