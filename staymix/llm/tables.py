"""Schemas, readers and row keys for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, struct, xxhash64

from staymix.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def row_key(documents: DataFrame) -> Column:
    """Build a non-null join key from ``doc_id`` and a text hash, to distinguish rows with null or duplicate ids."""
    return struct(
        documents["doc_id"].alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``row_key``, ``text`` and any extra columns, replacing null text with an empty string."""
    return documents.select(
        row_key(documents).alias("row_key"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``folds`` equals ``fold``. Null ids belong to no fold."""
    return expr(f"crc32(CAST(doc_id AS STRING)) % {folds} <=> {fold}")
