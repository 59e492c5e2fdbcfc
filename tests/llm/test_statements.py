"""Test that corpus queries with a SQL equivalent return the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from cuadre.crosscheck import duckdb_sql
from cuadre.llm import queries
from tests.compare import assert_same_rows, run_duckdb


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.nearest_vectors,
        queries.passage_removal,
    ],
)
def test_spark_query_matches_duckdb(spark, sample, query):
    assert_same_rows(
        query(spark, sample), run_duckdb(duckdb_sql(query.__name__), sample)
    )
