"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staymix.llm.tables import CORPUS_SCHEMAS
from staymix.sources.tables import table_path
from staymix.specs import get_reference_sql

_ARROW_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string()}
_SYLLABLES = "ba de fi go ku ma ne po ru sa te vo".split()
_WORDS = [
    *_SYLLABLES,
    *(a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_key score label size draw rate copies weight tilt cut place block order shard slot
    fingerprint keeper segment turns host ids trained digest locator count""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [_WORDS[int(len(_WORDS) * rng.random() ** 2)] for _ in range(num_words)]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text) rows covering nulls, empty and very long texts, ties, duplicate rows and a duplicate id."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_text(4, 60_000)),
        (5, "x" * 200_000),
        *[(6, generate_text(6))] * 2,
        (7, generate_text(6)),
        (8, generate_text(8)),
        (8, generate_text(9)),
        (None, generate_text(10)),
        (None, generate_text(8)),
        (None, None),
        (-(2**63), "Ünï cödé   \U0001f600 İ\x00K"),
        (2**63 - 1, "one"),
    ]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build a corpus table from tuples of its leading columns. The remaining columns are null."""
    schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in CORPUS_SCHEMAS[table_name].split(",")
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a corpus DataFrame with extra columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write every corpus table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def in_order(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_reference_rows(query, data_dir: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return in_order(connection.sql(get_reference_sql(query)).fetchall())
