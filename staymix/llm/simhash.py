"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-tree search.

A single tree over all fingerprints would prune poorly, because unrelated fingerprints all differ in about 32 bits.
Instead, the bits are split into blocks: fingerprints within the search radius must match on some of them (Manku, Jain
and Das Sarma, 2007), and each combination of blocks and values defines a *bucket* with its own tree. Buckets are hashed
into *shards*. A shard too large for one task is split into *parts*, each probed with the fingerprints of the others.

Trees are built on the executors and stored as a table. Spark broadcasts that table to the probes if it is under the
broadcast threshold, and otherwise shuffles each tree only to the tasks that probe it. Each task emits a spanning forest
of its matches rather than every pair in a dense cluster.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, pmod, struct
from xxhash import xxh64_intdigest

from staymix.functions import exprs
from staymix.llm.batches import Batches, to_utf8_bytes
from staymix.llm.bk_tree import Forest, build_forest, search
from staymix.llm.clusters import clusters, spanning_edges
from staymix.llm.tables import read_corpus, row_key
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PART_NODES = 16_384

_HASH_SEED = 42
# More blocks mean smaller buckets but more copies of each fingerprint. They are added until buckets average this size.
_BUCKET_NODES = 256
_MAX_MATCHING_BLOCKS = 4
_FOREST_DDL = ", ".join(f"{name} ARRAY<BIGINT>" for name in Forest._fields)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the fingerprint of a full text as the bitwise majority of the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts without words have fingerprint zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.lower().split(), shingle_words)
                for text in to_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return compute_fingerprints(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are null. Texts without words are matched like any other.
    Duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    grouped_df = _assign_representatives(documents, shingle_words, max_distance)
    return grouped_df.selectExpr(
        "row_key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each ``near_duplicate_groups`` group to one row with the smallest id, preserving all columns."""
    duplicates_df = (
        _assign_representatives(documents, shingle_words, max_distance)
        .filter("row_key != keeper")
        .select("row_key")
    )
    keyed_df = documents.select(
        row_key(documents).alias("row_key"), struct("*").alias("row")
    )
    distinct_df = keyed_df.dropDuplicates(["row_key"])
    return distinct_df.join(
        materialize(duplicates_df.distinct(), "near-copies"), "row_key", "left_anti"
    ).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, part_nodes: int = PART_NODES
) -> DataFrame:
    """Return edges ``(a, b)`` giving distinct fingerprints the same connectivity as all pairs within ``max_distance``.

    ``part_nodes`` is the approximate maximum number of nodes in a task's forest. It doesn't affect connectivity.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("the distance must be between 0 and 16 bits")
    num_fingerprints = fingerprints.count()
    masks = block_masks(num_fingerprints, max_distance)
    num_shards = max(math.ceil(2 * num_fingerprints * len(masks) / part_nodes), 1)
    bucket_exprs = ", ".join(
        f"xxhash64({index}, fingerprint & {mask}L)" for index, mask in enumerate(masks)
    )
    nodes = fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    nodes = nodes.withColumn("shard", pmod("bucket", lit(num_shards)))
    skewed_shards = (
        nodes.groupBy("shard")
        .agg(expr(f"ceil(count(*) / {part_nodes}) AS parts"))
        .filter("parts > 1")
    )
    nodes = nodes.join(
        materialize(skewed_shards, "crowded-shards"), "shard", "left"
    ).fillna(1, "parts")
    parts = nodes.withColumn(
        "part", expr("pmod(xxhash64(fingerprint), parts)")
    ).groupBy("shard", "parts", "part")
    forests_df = materialize(
        parts.applyInArrow(
            _build_partition_forest,
            f"shard BIGINT, parts BIGINT, part BIGINT, {_FOREST_DDL}",
        ),
        "bk-trees",
    )

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            for row in zip(*batch.columns):
                probe_buckets, probes, *arrays = (
                    cell.values.to_numpy() for cell in row
                )
                forest = Forest(*arrays)
                yield spanning_edges(
                    probes,
                    forest.fingerprints,
                    search(forest, probe_buckets, probes, max_distance),
                )

    trees = forests_df.selectExpr(
        "*", "explode(sequence(part, parts - 1)) AS probing_part"
    )
    probes = forests_df.selectExpr(
        "shard",
        "part AS probing_part",
        "explode(sequence(0L, part)) AS part",
        "buckets AS probe_buckets",
        "fingerprints AS probes",
    )
    join_keys = ["shard", "part", "probing_part"]
    joined_df = probes.repartition(
        get_shuffle_partitions(forests_df.sparkSession), *join_keys
    ).join(trees, join_keys)
    return joined_df.select("probe_buckets", "probes", *Forest._fields).mapInArrow(
        find_edges, "a BIGINT, b BIGINT"
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    for num_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = num_matching + max_distance
        if num_fingerprints <= _BUCKET_NODES * 2 ** (64 * num_matching / num_blocks):
            break
    bits = [*(2**bit for bit in range(63)), -(2**63)]
    return [
        sum(masks)
        for masks in combinations(
            (sum(bits[block::num_blocks]) for block in range(num_blocks)), num_matching
        )
    ]


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hexadecimal fingerprint and near-duplicate group of each document in ``data_dir``."""
    groups_df = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key`` and ``fingerprint``, and the key of its group's representative (``keeper``).

    No join reuses the partitioning of an aggregation, so Spark can split the skewed partition of a very large group.
    """
    df = documents.select(
        row_key(documents).alias("row_key"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    df = materialize(df, "fingerprints")
    min_key_expr = "min(struct(row_key.doc_id IS NULL AS anonymous, row_key)) AS first"
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(*exprs(min_key_expr, "count(*) AS copies")),
        "distinct",
    )
    components_df = clusters(
        link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )
    clustered_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_df = materialize(
        clustered_df.withColumn("cluster", coalesce("cluster", "fingerprint")),
        "named-fingerprints",
    )
    groups_df = clustered_df.groupBy("cluster").agg(
        *exprs("min(first).row_key AS keeper", "sum(copies) AS members")
    )
    representatives_df = clustered_df.join(
        materialize(groups_df.filter("members > 1"), "keepers"), "cluster"
    ).select("fingerprint", "keeper")
    return df.join(representatives_df, "fingerprint", "left").withColumn(
        "keeper", coalesce("keeper", "row_key")
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _build_partition_forest(nodes: pa.Table) -> pa.Table:
    forest = build_forest(nodes["bucket"].to_numpy(), nodes["fingerprint"].to_numpy())
    arrays = {
        name: pa.array([array], pa.list_(pa.int64()))
        for name, array in forest._asdict().items()
    }
    return pa.table(
        {name: nodes[name][:1] for name in ("shard", "parts", "part")} | arrays
    )
