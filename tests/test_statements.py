"""Check every standard query that has reference SQL against the result of that SQL in DuckDB."""

import pytest

from metricloom.plans.catalog import discover_queries
from metricloom.plans.statements import load_query_sql
from tests.comparing import assert_matches_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if load_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    assert_matches_reference_sql(
        spark, QUERIES_WITH_SQL[name], sample_dir, awkward_dir, empty_dir
    )
