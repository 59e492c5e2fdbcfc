"""Test that hash-based sampling selects the rows with the smallest hashes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64

from cuadre.llm.sampling import sample_by_hash


@pytest.mark.parametrize(
    ("count", "value"), [(0, "id"), (7, "id"), (50_000, "id"), (50_000, "1")]
)
def test_sample_by_hash_matches_full_sort(spark, count, value):
    df = spark.range(count).selectExpr(f"{value} AS value")
    hash_col = xxhash64("value")
    assert sample_by_hash(df, hash_col, 20).collect() == df.orderBy(hash_col).take(20)
