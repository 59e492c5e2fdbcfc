"""Test that the shard shuffle is a deterministic permutation and runs no Python on executors."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cuadre.llm import queries
from cuadre.llm.sharding import assign_shards, permute, shard_manifest, write_shards
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    collect_sorted,
)

ROWS = [
    *((i, make_text(i, 5)) for i in range(100)),
    *[(7, "hot")] * 60,
    *EDGE_CASE_ROWS,
]


def get_permuted_positions(spark, count, seed=0):
    return [
        row[0]
        for row in spark.range(count).select(permute(col("id"), count, seed)).collect()
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 1000, 10_001])
def test_permutation_is_bijective(spark, count):
    assert sorted(get_permuted_positions(spark, count)) == list(range(count))


def test_permutation_is_uncorrelated_across_positions_and_seeds(spark):
    first = get_permuted_positions(spark, 5000)
    second = get_permuted_positions(spark, 5000, seed=1)
    correlations = np.corrcoef([range(5000), first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_permutation_supports_positions_beyond_32_bits(spark):
    count = 10**13 + 7
    positions = collect_sorted(
        spark.range(count - 500, count).select(permute(col("id"), count))
    )
    assert len(set(positions)) == 500
    assert all(0 <= position < count for (position,) in positions)


def test_manifest_assigns_one_slot_per_row_regardless_of_partitioning(
    spark, spread_out
):
    manifest_df = shard_manifest(documents(spark, ROWS), 7)
    assert collect_sorted(manifest_df, "slot", "shard") == sort_rows(
        divmod(i, 7) for i in range(len(ROWS))
    )
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in ROWS]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert collect_sorted(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert collect_sorted(
        shard_manifest(documents(spark, ROWS[::-1]).repartition(5), 7)
    ) == collect_sorted(manifest_df)


def test_assign_shards_preserves_other_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:3])
    sharded_df = assign_shards(docs_df, ["doc_id"], 16)
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(
        docs_df.drop("shard")
    )
    assert collect_sorted(sharded_df, "shard", "slot") == [(0, 0), (1, 0), (2, 0)]


def test_written_shards_contain_all_documents_in_slot_order(
    spark, spread_out, tmp_path
):
    write_shards(documents(spark, ROWS), str(tmp_path / "out"), 3)
    actual = []
    for shard in range(3):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        actual += [(row["doc_id"], row["text"]) for row in rows]
    assert sort_rows(actual) == sort_rows((row[0], row[1] or "") for row in ROWS)


def test_empty_input_returns_no_rows(spark):
    assert shard_manifest(documents(spark, []), 4).collect() == []


def test_query_plan_has_no_python_operators(spark, sample):
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(queries.shuffled_shards(spark, sample))
    )
