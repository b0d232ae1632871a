"""Compare queries that can be expressed in SQL against their reference SQL."""

import pytest

from cubemill.queries import all_queries
from cubemill.queries.plain_sql import get_query_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "composite_index",
        "cube_gaps",
        "keyed_upsert",
        "labour_asof_join",
        "quarantine_load",
        "rolling_refresh",
        "rolling_window_slice",
        "unique_grain",
    ],
)
def test_query_matches_sql_without_broadcast_joins(spark, data_dir, no_broadcast, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), get_query_sql(name), data_dir)
