"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Queries and candidates are partitioned into blocks with a bounded number of components. Each pair
of blocks forms a *tile*, processed by one task. Tiles are large to keep the shuffle small, so a
task processes its candidates in slices called *runs*. A run has one sorted list per dimension. The
lists are scanned in lockstep from both ends, since query weights can be positive or negative. The
values scanned so far give lower and upper bounds on each candidate's score. A query terminates once
no candidate outside its top k has an upper bound reaching the k-th lower bound, and only then are
exact scores computed. A ranking window merges the per-tile results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

BLOCK_COMPONENTS = 1 << 22

# A run's sorted lists and bounds use about thirty times the memory of its vectors.
_RUNS_PER_BLOCK = 8

# Fraction of each list that has been scanned at each bounds check.
_SCAN_CUTOFFS = (0.5, 0.7, 0.85, 0.93, 0.97, 0.99, 1.0)
_PAIRS_PER_BATCH = 1 << 18
_INT64_LIMITS = np.iinfo(np.int64)


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    scale: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantized to
    ``floor(scale * x)``, so scores are exact integers, clamped to the range of a long. Ranks start
    at 1, ties go to the smaller ID, and a query never matches its own ID. Rows with a null ID or
    vector, or with a null or non-finite component, are dropped. Short vectors are zero-padded.
    Duplicate candidates are ranked separately, duplicate queries are deduplicated, and queries
    with the same ID share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = _filter_valid_vectors(queries_df)
    candidates_df = _filter_valid_vectors(candidates_df)
    num_query_blocks = _block_count(queries_df, block_components)
    min_blocks_for_parallelism = (
        candidates_df.sparkSession.sparkContext.defaultParallelism // num_query_blocks
    )
    num_candidate_blocks = max(
        _block_count(candidates_df, block_components), min_blocks_for_parallelism
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        return (
            df.withColumn(block_col, pmod(xxhash64("*"), lit(num_blocks)).cast("int"))
            .withColumn(
                other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
            )
            .groupBy("query_block", "candidate_block")
        )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(
            queries, candidates, k, scale, block_components / _RUNS_PER_BLOCK
        )

    # Pre-aggregate duplicates to keep block size bounded even if one row is a third of the table.
    distinct_queries_df = queries_df.distinct()
    candidate_counts_df = candidates_df.groupBy("vec_id", "embedding").count()
    query_tiles = group_by_tile(
        distinct_queries_df,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_tiles = group_by_tile(
        candidate_counts_df,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    matches_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


class SortedLists:
    """A block of integer-valued vectors stored as one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.owners = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.owners, axis=0)

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan inwards from both ends, yielding each component's centre and radius at each cutoff.

        Scanned components are exact. The rest are bounded by their list's two scan frontiers.
        """
        num_vectors, dimensions = self.values.shape
        known_values = np.zeros((num_vectors, dimensions))
        is_scanned = np.zeros((num_vectors, dimensions), bool)
        prev_depth = 0
        for cutoff in _SCAN_CUTOFFS:
            depth = math.ceil(cutoff * num_vectors / 2)
            for segment in (
                slice(prev_depth, depth),
                slice(num_vectors - depth, num_vectors - prev_depth),
            ):
                np.put_along_axis(
                    known_values, self.owners[segment], self.values[segment], axis=0
                )
                np.put_along_axis(is_scanned, self.owners[segment], True, axis=0)
            prev_depth = depth
            low = self.values[depth - 1]
            high = self.values[num_vectors - depth]
            yield np.where(is_scanned, known_values, (low + high) / 2), np.where(
                is_scanned, 0, (high - low) / 2
            )


def prune_candidates(
    queries: np.ndarray,
    scan_bounds: list[tuple[np.ndarray, np.ndarray]],
    is_eligible: np.ndarray,
    k: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and the eligible candidates that could still be in its top ``k``.

    Scores are integers, so a fractional penalty based on candidate index only breaks ties. The
    tolerance covers floating-point rounding, which can leave more than ``k`` candidates.
    """
    num_candidates = is_eligible.shape[1]
    max_abs_values = np.abs(scan_bounds[-1][0]).max(axis=0)
    tolerance = (
        np.abs(queries)
        @ max_abs_values
        * 4
        * (len(max_abs_values) + 2)
        * np.finfo(float).eps
    )
    active_queries = np.arange(len(queries))
    active_candidates = np.arange(num_candidates)
    for step, (centres, radii) in enumerate(scan_bounds, start=1):
        weights = queries[active_queries]
        estimates = np.where(
            is_eligible,
            weights @ centres[active_candidates].T - active_candidates / num_candidates,
            -np.inf,
        )
        error_bounds = (
            np.abs(weights) @ radii[active_candidates].T
            + tolerance[active_queries, None]
        )
        if len(active_candidates) > k:
            kth_lower_bound = np.partition(estimates - error_bounds, -k, axis=1)[:, -k]
            is_eligible = is_eligible & (
                estimates + error_bounds >= kth_lower_bound[:, None]
            )
        is_finished = (is_eligible.sum(axis=1) <= k) | (step == len(scan_bounds))
        for row in np.flatnonzero(is_finished):
            yield active_queries[row], active_candidates[is_eligible[row]]
        if is_finished.all():
            return
        active_queries = active_queries[~is_finished]
        is_eligible = is_eligible[~is_finished]
        keep_mask = is_eligible.any(axis=0)
        active_candidates = active_candidates[keep_mask]
        is_eligible = is_eligible[:, keep_mask]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Widen float32 only inside the tiles, which halves the shuffle size.
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    element_type = "float" if is_float32 else "double"
    typed_df = df.selectExpr(
        "CAST(vec_id AS long)", f"CAST(embedding AS array<{element_type}>)"
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _block_count(df: DataFrame, block_components: int) -> int:
    (total_components,) = df.agg(F.sum(size("embedding") + 1)).first()
    return math.ceil((total_components or 1) / block_components)


def _to_quantized_matrix(table: pa.Table, dimensions: int, scale: int) -> np.ndarray:
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    matrix = np.zeros((len(table), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        table["embedding"]
    )
    return np.floor(matrix * scale)


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (np.abs(vectors) @ np.abs(query) < 2**53).all():
        return (vectors @ query).astype(np.int64)
    to_python_ints = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_ints(vectors) @ to_python_ints(query),
        _INT64_LIMITS.min,
        _INT64_LIMITS.max,
    ).astype(np.int64)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, scale: int, run_components: float
) -> pa.Table:
    top_matches = np.empty((3, 0), np.int64)
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        max_lengths = (
            pc.max(pc.list_value_length(t["embedding"])).as_py()
            for t in (queries, candidates)
        )
        dimensions = max(1, *max_lengths)
        query_vectors = _to_quantized_matrix(queries, dimensions, scale)
        query_ids = queries["vec_id"].to_numpy()
        rows_per_run = math.ceil(run_components / dimensions)
        for start in range(0, len(candidates), rows_per_run):
            run_matches = _search_run(
                query_vectors,
                query_ids,
                candidates.slice(start, rows_per_run),
                k,
                scale,
            )
            top_matches = _top_k_per_query(
                np.concatenate([top_matches, *run_matches], axis=1), k
            )
    return pa.table(list(top_matches), ["query_id", "vec_id", "score"])


def _search_run(
    queries: np.ndarray, query_ids: np.ndarray, run: pa.Table, k: int, scale: int
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` in a run as a three-row array: query ID, candidate ID, score."""
    vectors = _to_quantized_matrix(run, queries.shape[1], scale)
    candidate_ids = run["vec_id"].to_numpy()
    duplicate_counts = np.minimum(run["count"].to_numpy(), k)
    scan_bounds = list(SortedLists(vectors).read())
    batch_size = math.ceil(_PAIRS_PER_BATCH / len(candidate_ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_ids = query_ids[start : start + batch_size]
        for row, candidate_indices in prune_candidates(
            batch, scan_bounds, batch_ids[:, None] != candidate_ids, k
        ):
            candidate_indices = np.repeat(
                candidate_indices, duplicate_counts[candidate_indices]
            )
            scores = _exact_scores(vectors[candidate_indices], batch[row])
            top_k = np.argsort(~scores, kind="stable")[:k]
            yield np.stack(
                [
                    np.full(len(top_k), batch_ids[row]),
                    candidate_ids[candidate_indices[top_k]],
                    scores[top_k],
                ]
            )


def _top_k_per_query(matches: np.ndarray, k: int) -> np.ndarray:
    query_ids, candidate_ids, scores = matches
    order = np.lexsort((candidate_ids, ~scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return matches[:, order[ranks < k]]
