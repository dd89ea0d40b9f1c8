"""Helpers for comparing a query's result with its reference SQL."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymix.sources.tables import TABLE_SCHEMAS, table_path
from staymix.specs import get_reference_sql, with_definitions


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def select(sql: str, data_dir: str) -> list[dict]:
    """Run a query with the shared reference SQL definitions in scope and return its rows."""
    return run_sql(with_definitions(sql), data_dir).to_pylist()


def assert_matches_reference_sql(
    result_df: DataFrame, query: Callable, data_dir: str, least_rows: int = 0
) -> None:
    """Assert that the result has the same schema and rows as the query's reference SQL, ignoring row order."""
    actual = _normalize_table(result_df.toArrow())
    expected = _normalize_table(run_sql(get_reference_sql(query), data_dir))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows >= least_rows
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif actual_col != expected_col:
            mismatch_idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_idx, 1).to_pylist()} should be {expected.slice(mismatch_idx, 1).to_pylist()}"
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    """Reset nullability flags, cast timestamps to UTC and sort by all columns, non-float columns first."""
    fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
