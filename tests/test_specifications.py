"""Tests that every query with a SQL specification exactly matches its reference SQL result."""

import pytest

from staymix.catalog import queries
from staymix.operators.skew import find_hot_keys
from staymix.schemas import CHECKIN_KEY
from staymix.session import configured
from staymix.sources.tables import read_table
from staymix.specs import get_reference_sql
from tests.comparison import assert_matches_reference_sql

_QUERIES_WITH_SPECS = {
    name: query for name, query in sorted(queries().items()) if get_reference_sql(query)
}
_NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

parametrize_queries = pytest.mark.parametrize(
    "query", _QUERIES_WITH_SPECS.values(), ids=_QUERIES_WITH_SPECS
)


@parametrize_queries
def test_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_reference_sql(query(spark, sample_dir), query, sample_dir)


@pytest.mark.parametrize(
    ("table", "keys"), [("bookings", CHECKIN_KEY), ("weather_log", ["key"])]
)
def test_edge_case_data_has_hot_keys(spark, awkward_dir, small_hot_keys, table, keys):
    assert find_hot_keys(read_table(spark, awkward_dir, table), keys)


@parametrize_queries
def test_matches_reference_sql_on_edge_cases_with_hot_keys_and_non_default_conf(
    spark, awkward_dir, small_hot_keys, query
):
    with configured(spark, _NON_DEFAULT_SESSION_CONF):
        assert_matches_reference_sql(
            query(spark, awkward_dir), query, awkward_dir, least_rows=1
        )
