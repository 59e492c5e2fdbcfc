"""Quality classifier: a small calibrated network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from cuadre.llm.network import Network, fit_network
from cuadre.llm.random_indexing import NUM_FEATURES, context_vectors, document_vectors
from cuadre.llm.sampling import sample_by_hash
from cuadre.llm.words import apply_text_udf

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """The broadcast context vector table (8 MB for any corpus size) and the trained network."""

    contexts: Broadcast
    network: Network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Build word vectors from all texts, and fit the network to ``labels.quality`` by ``doc_id``.

    Training uses at most ``max_training_rows`` documents, those with the smallest id hashes. Labels
    other than 0 and 1, or with no matching document, are ignored. Labels are deduplicated per
    document, and conflicts resolve to 0. With no labels at all, every score is 0.5.
    """
    contexts = docs.sparkSession.sparkContext.broadcast(context_vectors(docs))

    def embed_texts(texts: pa.Array) -> pa.Array:
        vectors = document_vectors(texts, contexts.value)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * NUM_FEATURES, vectors.ravel()
        )

    sample_hash = xxhash64(lit(seed), "doc_id")
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(valid_labels, sample_hash, max_training_rows)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            apply_text_udf(embed_texts, "array<float>", "text").alias("vector"),
        )
        .distinct()
        .orderBy(sample_hash, "vector")
        .limit(max_training_rows)
        .toArrow()
    )
    features = (
        examples["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    network = fit_network(features, examples["label"].to_numpy(), hidden_units, seed)
    return QualityModel(contexts, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the predicted probability that a document is high quality.

    The score depends only on the full text, so identical texts tie. Empty texts are scored too.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        vectors = document_vectors(texts, model.contexts.value)
        # Round because a matrix product's low-order bits depend on the other rows in the batch.
        return pa.array(model.network.probabilities(vectors).round(9))

    return docs.withColumn("score", apply_text_udf(score_texts, "double", "text"))
