"""Tests that every query with an exact result matches its reference SQL."""

import pytest

from kerbline.queries.catalogue import all_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    query = QUERIES_WITH_SQL[name]
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
