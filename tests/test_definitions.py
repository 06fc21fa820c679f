"""Check that every query with an SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from fareloom.catalog import discover_queries
from fareloom.definitions import list_definition_names, load_definition
from tests.comparing import assert_matches_sql

QUERIES = [
    query
    for name, query in discover_queries().items()
    if name in list_definition_names()
]
END_TO_END_QUERIES = [query for query in QUERIES if ".steps." not in query.__module__]

pytestmark = pytest.mark.usefixtures("database")


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_on_edge_cases(spark, odd_data, many_partitions, query):
    assert_matches_sql(
        query(spark, odd_data), load_definition(query.__name__), odd_data
    )


@pytest.mark.parametrize("query", END_TO_END_QUERIES)
def test_query_matches_sql_on_shop_data(spark, shop_data, query):
    assert_matches_sql(
        query(spark, shop_data), load_definition(query.__name__), shop_data
    )
