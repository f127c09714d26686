"""Check that each query with reference SQL returns the same rows as that SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from lapsewise.queries.catalog import discover_queries
from tests.support import assert_matches_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    pytest.param(q, id=name)
    for name, q in discover_queries().items()
    if get_reference_sql(q)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, get_reference_sql(query))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_many_partitions(spark, shop, query):
    assert_matches_sql(query(spark, shop), shop, get_reference_sql(query))
