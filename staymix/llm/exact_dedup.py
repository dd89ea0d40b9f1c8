"""Streaming exact deduplication using only built-in Spark expressions.

State is stored in RocksDB and never expires. For each digest it holds the id of the canonical row, the row count and
locators (file and row index) for the content, but no text. When a micro-batch contains a repeated digest, the new and
previously seen rows are read back by locator and compared byte for byte. No other text is ever shuffled.

Texts are duplicates if they are identical after removing ASCII whitespace. Null is treated as empty.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, expr, substring, unhex
from pyspark.sql.streaming import StreamingQuery

from staymix.functions import exprs
from staymix.operators.latest import latest_per_key
from staymix.session import configured, get_shuffle_partitions
from staymix.sources import files
from staymix.sources.parquet import read_output, write_batch
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import table_path
from staymix.streaming.run import Run, use_rocksdb_state_store

_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
_LOCATOR_DDL = "STRUCT<file STRING, row BIGINT>"
_RANK_DDL = "STRUCT<shortness INT, anonymous BOOLEAN, doc_id BIGINT, tiebreak BIGINT>"
# Each micro-batch logs two kinds of rows: its input rows, which have a locator, and the state entries they updated.
_DEDUP_LOG_SCHEMA = (
    f"digest BINARY, text_sha256 STRING, rank {_RANK_DDL}, locator {_LOCATOR_DDL}, "
    f"keeper {_RANK_DDL}, group_size BIGINT, witnesses ARRAY<{_LOCATOR_DDL}>"
)
_DEDUP_AGGREGATES = ("min(rank) AS keeper", "count(*) AS group_size")

# Maximum number of 64-bit words in the bitmap of requested rows. This bounds the broadcast size.
_BITMAP_WORDS = 2**20
_INPUT_BYTES_PER_STATE_PARTITION = 64 * 2**20
# By default, RocksDB preallocates disk space and write buffers for every state partition, however small.
_LOW_FOOTPRINT_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_exact_dedup(
    spark: SparkSession,
    documents_path: str,
    output_dir: str,
    run_config: Run,
    digest_bytes: int = 32,
) -> StreamingQuery:
    """Start deduplicating a Parquet table of documents, writing results to ``output_dir`` for ``read_decisions``.

    The source files must not be moved or deleted, because the state references their rows. Lowering ``digest_bytes``
    shrinks the state and makes hash collisions more likely, but never changes the result.
    """
    run_config.claim(spark, [output_dir], [documents_path], digest_bytes=digest_bytes)
    reader = spark.readStream.schema(_DOCUMENT_SCHEMA)
    if run_config.max_files:
        reader = reader.option("maxFilesPerTrigger", run_config.max_files)
    # Both branches of the union reuse this exchange, so each text is scanned and hashed once.
    input_df = (
        _extract_dedup_fields(reader.parquet(_path_to_glob(documents_path)))
        .drop("body")
        .repartition("locator")
    )
    digest = unhex(substring("text_sha256", 1, 2 * digest_bytes)).alias("digest")
    # In whichever order Spark merges stored and new aggregates, either the first or the last locator is a stored one.
    state_df = input_df.groupBy(digest).agg(
        *exprs(*_DEDUP_AGGREGATES, "array(first(locator), last(locator)) AS witnesses")
    )

    def write_and_verify_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id, f"{output_dir}/ledger")
        log_df = read_output(
            spark, f"{output_dir}/ledger/batch_id={batch_id}", _DEDUP_LOG_SCHEMA
        )
        repeated_digests_df = log_df.filter("group_size > 1")
        new_candidates_df = log_df.filter("locator IS NOT NULL").join(
            repeated_digests_df.select("digest"), "digest", "left_semi"
        )
        candidates_df = _read_by_locators(
            new_candidates_df.select("locator").union(
                repeated_digests_df.select(explode("witnesses"))
            )
        )
        body_counts_df = (
            candidates_df.select(digest, "body").distinct().groupBy("digest").count()
        )
        write_batch(
            body_counts_df.filter("count > 1").select("digest"),
            batch_id,
            f"{output_dir}/collisions",
        )

    with use_rocksdb_state_store(spark), configured(spark, _LOW_FOOTPRINT_STATE_CONF):
        changes_df = input_df.select(digest, "*").unionByName(
            state_df, allowMissingColumns=True
        )
        return run_config.each_batch(changes_df, write_and_verify_batch)


def read_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, locator`` for each document processed so far.

    Among duplicates, the text with the most code points is kept. Ties go to the smallest id, with null ids last.
    Identical rows are each counted and returned, but only one is marked as kept. Empty input produces empty output.
    """
    log_df = read_output(spark, f"{output_dir}/ledger", _DEDUP_LOG_SCHEMA)
    input_df = log_df.filter("locator IS NOT NULL").select(
        "digest", "text_sha256", "rank", "locator"
    )
    state_df = log_df.filter("locator IS NULL").select("digest", "keeper", "group_size")
    # Join to a materialized table so Spark can split the skewed partition of a heavily duplicated digest.
    decisions_df = input_df.join(
        materialize(latest_per_key(state_df, ["digest"], ["group_size"]), "keepers"),
        "digest",
    )
    collisions_df = read_output(spark, f"{output_dir}/collisions", "digest BINARY")
    if not collisions_df.isEmpty():
        resolved_df = _resolve_hash_collisions(
            input_df.join(collisions_df, "digest", "left_semi").select("locator")
        )
        decisions_df = (
            decisions_df.join(collisions_df, "digest", "left_anti")
            .drop("digest")
            .unionByName(resolved_df)
        )
    return decisions_df.selectExpr(
        "rank.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "rank = keeper AS kept",
        "text_sha256",
        "locator",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication on the documents in ``data_dir`` and map each one to its canonical row."""
    documents_path = table_path(data_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "exact-dedup")
    partitions_by_size = (
        files.get_size_bytes(spark, documents_path) // _INPUT_BYTES_PER_STATE_PARTITION
    )
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, partitions_by_size),
    )
    run_config = Run(f"{scratch_dir}/checkpoint", drain=True, partitions=num_partitions)
    start_exact_dedup(
        spark, documents_path, f"{scratch_dir}/output", run_config
    ).awaitTermination()
    return read_decisions(spark, f"{scratch_dir}/output").drop("locator")


def _extract_dedup_fields(documents_df: DataFrame) -> DataFrame:
    """Compute each row's ``locator``, normalized ``body``, its SHA-256 digest and ``rank``. The lowest rank is kept."""
    normalized_df = documents_df.selectExpr(
        "doc_id",
        "coalesce(length(text), 0) AS n_chars",
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator",
        r"regexp_replace(replace(coalesce(text, ''), ' ', ''), r'[\x09-\x0D]+', '') AS body",
    )
    rank_expr = "struct(-n_chars AS shortness, doc_id IS NULL AS anonymous, doc_id, xxhash64(locator) AS tiebreak) AS rank"
    return normalized_df.selectExpr(
        "sha2(body, 256) AS text_sha256", rank_expr, "locator", "body"
    )


def _read_by_locators(locators_df: DataFrame) -> DataFrame:
    """Read the rows at the given locators, plus any bitmap false positives. Only the referenced files are opened."""
    word_index_expr = (
        f"pmod(xxhash64(locator.file, locator.row DIV 64), {_BITMAP_WORDS})"
    )
    bit_mask_expr = "shiftleft(1L, int(locator.row % 64))"
    file_bitmaps_df = locators_df.groupBy(
        *exprs("locator.file AS file", f"{word_index_expr} AS word")
    ).agg(*exprs(f"bit_or({bit_mask_expr}) AS bits"))
    file_bitmaps_df = materialize(file_bitmaps_df, "wanted-rows")
    paths = [
        _escape_glob(unquote(row.file))
        for row in file_bitmaps_df.select("file").distinct().collect()
    ]
    documents_df = _extract_dedup_fields(
        locators_df.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(*paths)
    )
    bitmap_df = file_bitmaps_df.groupBy("word").agg(*exprs("bit_or(bits) AS bits"))
    return documents_df.join(
        broadcast(bitmap_df),
        expr(f"word = {word_index_expr} AND bits & {bit_mask_expr} != 0"),
        "left_semi",
    )


def _resolve_hash_collisions(locators_df: DataFrame) -> DataFrame:
    """Regroup rows with colliding digests by their full ``body`` and select the canonical row of each group."""
    colliding_df = materialize(
        _read_by_locators(locators_df).join(locators_df, "locator", "left_semi"),
        "collided",
    )
    return colliding_df.join(
        materialize(
            colliding_df.groupBy("body").agg(*exprs(*_DEDUP_AGGREGATES)), "keepers"
        ),
        "body",
    ).drop("body")


def _path_to_glob(path: str) -> str:
    """Build a glob matching only this path. A streaming file source accepts a single file only as a glob."""
    parent, separator, basename = _escape_glob(path.rstrip("/")).rpartition("/")
    return f"{parent}{separator}{{{basename}}}"


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
