"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from cuadre.llm.minhash import SimilarityConfig, probe_order, compute_signatures
from cuadre.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    collect_sorted,
    split_words,
)


def brute_force_near_duplicates(rows, similarity):
    def get_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, bool(words)))
        }

    k = similarity.shingle_words
    doc_shingles = [(row[0], get_shingles(row[1])) for row in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for (id_a, a), (id_b, b) in combinations(
        [s for s in doc_shingles if s[0] is not None and s[1]], 2
    ):
        intersection_size = len(a & b)
        if 100 * intersection_size >= similarity.percent * (
            len(a) + len(b) - intersection_size
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (i, len(shingles), min(groups[i]), i == min(groups[i]))
        for i, shingles in doc_shingles
    )


def apply_random_edits(text, num_edits, rng):
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate edit chains, near-threshold variants and pairs not linked via a bucket center."""
    rng = random.Random(1)
    chain = [make_text("chain", 120)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    base = make_text("base", 400)
    prefix = make_text("passage", 70)
    variants = [apply_random_edits(base, rng.randint(0, 16), rng) for _ in range(120)]
    outliers = [apply_random_edits(base, 12, rng) for _ in range(30)]
    prefixed_texts = [f"{prefix} {make_text(i, rng.randint(0, 25))}" for i in range(80)]
    short_texts = ["a b", "A  B", "a b c", "É", "é", "b a"]
    boundary_texts = [
        " ".join(split_words(make_text("edge", 30))[:n]) for n in (22, 19, 15)
    ]
    outlier_variants = [apply_random_edits(text, 8, rng) for text in outliers]
    texts = [
        *chain,
        *variants,
        *outliers,
        *outlier_variants,
        *prefixed_texts,
        *short_texts,
        *boundary_texts,
        *[make_text("hot", 50)] * 150,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [SimilarityConfig(3, 85), SimilarityConfig()])
def test_groups_match_brute_force(spark, spread_out, similarity):
    rows = [
        *enumerate(make_near_duplicate_texts()),
        *EDGE_CASE_ROWS,
        (3, make_text("least", 60)),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), similarity)
    assert collect_sorted(groups_df) == brute_force_near_duplicates(rows, similarity)


def test_finds_pairs_not_linked_via_bucket_center(spark):
    class SingleBucketConfig(SimilarityConfig):
        def summary(self, column):
            return super().summary(column).withField("buckets", array(lit(0)))

    rows = list(enumerate(make_near_duplicate_texts()))
    similarity = SingleBucketConfig(3, 85)
    groups_df = near_duplicate_groups(documents(spark, rows), similarity)
    assert collect_sorted(groups_df) == brute_force_near_duplicates(rows, similarity)


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text("copied", 200)
    docs_df = documents(
        spark,
        [(3, text), (2, text + " more"), (2, text), (4, text.upper()), *EDGE_CASE_ROWS],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [2, 4, *range(901, 909), None, None, -(2**63)]
    assert collect_sorted(deduplicated_df, "doc_id") == sort_rows(
        (i,) for i in expected_ids
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    probes = probe_order(160)
    unions = rng.integers(0, 2**64, (200, size), np.uint64)
    left = compute_signatures(
        [np.sort(union[: size * 8 // 10]) for union in unions], probes
    )
    right = compute_signatures(
        [np.sort(union[size // 10 :]) for union in unions], probes
    )
    assert left.all()
    assert (left == right).mean() == pytest.approx(0.7, abs=0.015)


def test_rejects_config_with_too_few_bands():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(percent=10, bands=4)
