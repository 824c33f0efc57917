"""Test every catalog query on empty tables and identify the queries that have DuckDB reference SQL."""

from pathlib import Path

import pytest

from strandwatch import plans
from strandwatch.plans.catalog import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if any(Path(plans.__file__).parent.glob(f"*/sql/{name}.sql"))
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
