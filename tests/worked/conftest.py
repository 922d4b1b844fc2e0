"""Fixtures for small, hand-calculated examples with explicit expected rows."""

import pytest

from tests.support.rows import write_data_folder
from tickertone.plans.catalog import get_named_queries


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given rows. All other tables are empty."""

    def run_query(name, **tables):
        return get_named_queries()[name](spark, write_data_folder(tmp_path, **tables))

    return run_query
