"""Every named query that can be expressed in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tickertone.plans.catalog import get_named_queries
from tickertone.plans.sql import load_sql_queries

QUERIES = get_named_queries()
SQL_STATEMENTS = load_sql_queries()


@pytest.fixture(scope="module", params=["sample_data", "awkward_data"])
def comparisons(spark, request):
    """Yield futures for the selected comparisons on one dataset, keyed by query name.

    The comparisons run concurrently because small queries spend most of their time in planning.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}

    def compare_to_sql(name):
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(compare_to_sql, name)
        for name in SQL_STATEMENTS
        if f"test_query_matches_its_statement[{request.param}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
