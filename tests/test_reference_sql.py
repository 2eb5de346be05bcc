"""Each query with a SQL statement of its result agrees with DuckDB on the same tables.

The statements live beside the query code; here both sides run over the smallest data folder and
over the odd folder, whose tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_connection
from crosswalker import jobs
from crosswalker.plans.reference_sql import QUERIES

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_connection(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, connections, folder, name):
    root = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, root)
    problem = diff(result, connections[folder], QUERIES[name])
    assert problem is None, problem
