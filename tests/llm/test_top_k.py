"""Test top-k vector search against brute-force scoring with Python integers."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pytest

from cuadre.llm.top_k import SortedLists, prune_candidates, top_k_search
from tests.llm.corpus import sort_rows, table, collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<double>, score string, count string"


def brute_force_top_k(rows, k):
    quantized_rows = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in {row for row in quantized_rows if row[0] % 10 == 0}:
        scores = (
            (sum(map(mul, query, v)), i) for i, v in quantized_rows if i != query_id
        )
        top_matches = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in scores
        )[:k]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_matches, start=1)
        ]
    return sort_rows(results)


def search(spark, rows, k, block_components=8000):
    vectors_df = table(spark, ((*row, "x", "x") for row in rows), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    return collect_sorted(
        top_k_search(queries_df, vectors_df, k, 1024, block_components)
    )


@pytest.mark.parametrize("block_components", [200, 1600, 8000])
def test_handles_ties_and_edge_case_vectors(spark, block_components):
    rng = np.random.default_rng(0)
    duplicate_vector = rng.normal(size=8).tolist()
    vectors = rng.normal(size=(200, 8)).tolist() + [duplicate_vector] * 120
    vectors += (rng.integers(-1, 2, (80, 8)) / 1024).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan] * 8,
        [-math.inf],
        [9.0, 9.0],
        [0.5] * 11,
    ]
    rows = [
        *enumerate(vectors),
        *((1000 + 10 * i, v) for i, v in enumerate(edge_cases)),
    ]
    rows += [
        (None, duplicate_vector),
        (2001, [1e9 + 0.25] * 8),
        *[(-20, [2 * x for x in duplicate_vector])] * 3,
    ]
    assert search(spark, rows, 10, block_components) == brute_force_top_k(rows, 10)


def test_searches_high_dimensional_float32_vectors_across_blocks(spark):
    rows = list(
        enumerate(
            np.random.default_rng(2).normal(size=(300, 768)).astype("f4").tolist()
        )
    )
    vectors_df = table(spark, rows, "vec_id long, embedding array<float>")
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 3, 1024, 50 * 768
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows, 3)


def test_scores_are_exact_beyond_float_precision(spark):
    rows = [(0, [2e6 + 1 / 1024, 1 / 1024]), (10, [1e30, 0.0])]
    rows += [(i, [2e6 + 1 / 1024, i / 1024]) for i in range(1, 6)]
    assert search(spark, rows, 6) == brute_force_top_k(rows, 6)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0])], [(1, [1.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert search(spark, rows, 10) == brute_force_top_k(rows, 10)


def test_bounds_are_valid_and_pruning_terminates_early():
    vectors = np.random.default_rng(1).integers(-50, 50, (501, 6)).astype(float)
    vectors[[7, 300]] = 900
    bounds = list(SortedLists(vectors).read())
    assert all((np.abs(vectors - centres) <= radii).all() for centres, radii in bounds)
    assert bounds[0][1].any() and not bounds[-1][1].any()
    bounds_with_sentinel = [bounds[0], None, bounds[-1]]
    ((_, top_indices),) = prune_candidates(
        np.ones((1, 6)), bounds_with_sentinel, np.ones((1, 501), bool), 2
    )
    assert top_indices.tolist() == [7, 300]
