"""Tests that every query handles empty input tables."""

import pytest

from staymix.catalog import queries
from tests.builders import write_tables

_QUERIES = dict(sorted(queries().items()))


@pytest.mark.parametrize("query", _QUERIES.values(), ids=_QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
