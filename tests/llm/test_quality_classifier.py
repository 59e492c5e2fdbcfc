"""Tests for the quality classifier's held-out accuracy, label leakage and determinism."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cuadre.llm import queries
from cuadre.llm.network import fit_network, fit_temperature
from cuadre.llm.quality_classifier import score_quality, train_quality_model
from cuadre.llm.random_indexing import context_vectors
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text, table, collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scores_df = queries.quality_scores(spark, sample)
    labels_df = queries.read_table(spark, sample, "labels")
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )
    assert (
        np.mean([(row.score - row.quality) ** 2 for row in rows if row.held_out])
        <= 0.02
    )

    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = queries.read_table(spark, sample, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted(scores_df)


def test_handles_edge_case_documents_and_labels(spark):
    # Deliberately corrupt every second text to create low-quality examples.
    rows = [
        (i, make_text(i, 60).replace(" ", "### " if i % 2 else " ")) for i in range(80)
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS])
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (3, 1),
        (901, 1),
        (908, None),
        (904, 7),
        (12345, 0),
    ]
    labels_df = table(
        spark, [*((i, 1 - i % 2) for i in range(60)), *edge_case_labels], LABEL_SCHEMA
    )
    model = train_quality_model(docs_df, labels_df, max_training_rows=50)
    scores = collect_sorted(score_quality(docs_df, model), "doc_id", "score")
    assert len(scores) == docs_df.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id == 908}) == 1
    assert all((dict(scores)[i] < 0.5) == i % 2 for i in range(60, 80))


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_quality_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_quality(documents(spark, []), model).collect() == []
    assert set(
        collect_sorted(score_quality(documents(spark, EDGE_CASE_ROWS), model), "score")
    ) == {(0.5,)}


def test_words_with_same_context_have_same_vector(spark):
    vectors = context_vectors(
        documents(spark, [(1, "my cat sleeps"), (2, "my dog sleeps"), (3, "z")])
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert (len(nonzero_vectors), len(np.unique(nonzero_vectors, axis=0))) == (4, 2)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:2000], labels[:2000], hidden_units=16, seed=0)
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)
