"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and a data directory containing the labels and the benchmark. Every stage
except the last preserves its input columns, regardless of their names. Null text is treated as an empty string, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from staymix.llm.decontamination import drop_contaminated
from staymix.llm.mixing import cycling_weights, plan_mix
from staymix.llm.quality import fit_corpus_quality_model, drop_low_quality
from staymix.llm.sharding import assign_shards
from staymix.llm.simhash import drop_near_duplicates
from staymix.llm.tables import read_corpus
from staymix.sources.scratch import materialize

SHARDS = 8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labels in ``sf_dir``. Duplicates get the same result."""
    return drop_low_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, with weights cycling through 1, 2, 3. Rows keep their id and occur up to 3x."""
    return plan_mix(docs, cycling_weights).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` based on its id and a unique ``slot``, overwriting any columns with those names."""
    return assign_shards(docs, SHARDS, tiebreak=["text"])


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet on shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
