"""Random-indexing word vectors (Kanerva et al., 2000) and per-document pooling.

A word's *index vector* has a few entries of +1 or -1, chosen by its hash. Its *context vector* is
the sum of the index vectors of its neighbours over the whole corpus. Context vectors are stored in
a fixed-size table where colliding words share a row, so the model doesn't grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuadre.llm.words import (
    WordSpans,
    iter_chunks,
    concat_texts,
    splitmix64,
    split_words,
    word_hashes,
)

TABLE_ROWS = 1 << 16
CONTEXT_DIMENSIONS = 32
SPELLING_DIMENSIONS = 64
NUM_FEATURES = CONTEXT_DIMENSIONS + SPELLING_DIMENSIONS + 3

_NONZEROS = 2
_SELF_DIMENSIONS = 256
_TABLE_PARTITIONS = 256
_FAN_IN = 256
_WORDS_PER_BATCH = 1 << 16

# Byte classes: ASCII lowercase, uppercase, digit and non-ASCII. Any other byte is its own class.
_BYTE_CLASSES = np.array(
    [
        0x80 if byte >= 0x80 else ord("a" if c.islower() else "A" if c.isupper() else c)
        for byte, c in (
            (byte, "0" if chr(byte).isdigit() else chr(byte)) for byte in range(256)
        )
    ],
    np.uint64,
)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Build the context vector table from all texts. Rows are L2-normalized, or zero if unused.

    Each task computes a partial table, and these are summed slice by slice in a tree aggregation.
    The sums are integers, so the result is independent of partitioning.
    """
    num_cells = TABLE_ROWS * CONTEXT_DIMENSIONS

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(num_cells, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch[0]):
                _accumulate_contexts(table, batch[0][chunk])
        if table.any():
            sums = pa.ListArray.from_arrays(
                np.arange(0, num_cells + 1, num_cells // _TABLE_PARTITIONS), table
            )
            yield pa.record_batch({"part": np.arange(_TABLE_PARTITIONS), "sums": sums})

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        stacked = (
            group["sums"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        )
        return group.slice(0, 1).set_column(1, "sums", pa.array([stacked.sum(axis=0)]))

    texts_df = docs.selectExpr("CAST(text AS string)")
    num_tables = max(texts_df.rdd.getNumPartitions(), 2)
    partial_sums = texts_df.mapInArrow(
        compute_partial_sums, "part long, sums array<long>"
    )
    partial_sums = partial_sums.selectExpr("*", "spark_partition_id() AS branch")
    while num_tables > 1:
        branches = partial_sums.selectExpr(
            "part", "sums", f"branch div {_FAN_IN} AS branch"
        )
        partial_sums = branches.groupBy("part", "branch").applyInArrow(
            merge_partial_sums, branches.schema
        )
        num_tables = -(-num_tables // _FAN_IN)

    table = np.zeros((_TABLE_PARTITIONS, num_cells // _TABLE_PARTITIONS))
    totals = partial_sums.toArrow()
    for part, sums in zip(totals["part"], totals["sums"], strict=True):
        table[part.as_py()] += sums.values.to_numpy()
    table = table.reshape(TABLE_ROWS, CONTEXT_DIMENSIONS)
    return (table / np.linalg.norm(table, axis=1, keepdims=True).clip(1)).astype(
        np.float32
    )


def document_vectors(texts: pa.Array, contexts: np.ndarray) -> np.ndarray:
    """Return ``NUM_FEATURES`` values per text, pooled over all its words, or zeros if it has none.

    A word's vector concatenates its context vector and the index vector of its word shape, which is
    informative even for a word seen once. These are mean-pooled, then extended with the log word
    count and two repetition features: the norm of the mean index vector, and the rate of identical
    adjacent words.
    """
    text_buffer = concat_texts(texts)
    words = split_words(text_buffer)
    hashes = word_hashes(text_buffer.data, words)
    doc_indices = words.owners()
    word_counts = words.counts()[:, None]

    def sum_index_vectors(feature_hashes: np.ndarray, dimensions: int) -> np.ndarray:
        sums = sum(
            np.bincount(
                doc_indices * dimensions + indices, signs, len(texts) * dimensions
            )
            for indices, signs in _index_entries(feature_hashes, dimensions)
        )
        return sums.reshape(len(texts), dimensions)

    rows = _hash_to_row_indices(hashes)
    context_sums = np.zeros((len(texts), CONTEXT_DIMENSIONS))
    for doc_idx, (doc_start, doc_end) in enumerate(pairwise(words.bounds.tolist())):
        for start in range(doc_start, doc_end, _WORDS_PER_BATCH):
            context_sums[doc_idx] += contexts[
                rows[start : min(start + _WORDS_PER_BATCH, doc_end)]
            ].sum(axis=0)
    shape_sums = sum_index_vectors(
        _word_shape_hashes(text_buffer.data, words), SPELLING_DIMENSIONS
    )
    index_norms = np.linalg.norm(
        sum_index_vectors(hashes, _SELF_DIMENSIONS), axis=1, keepdims=True
    )
    bigram_starts = words.window_starts(2)
    adjacent_repeats = np.bincount(
        doc_indices[bigram_starts],
        hashes[bigram_starts] == hashes[bigram_starts + 1],
        len(texts),
    )[:, None]
    means = np.hstack(
        [context_sums, shape_sums, index_norms, adjacent_repeats]
    ) / word_counts.clip(1)
    return np.hstack([means, np.log1p(word_counts)]).astype(np.float32)


def _hash_to_row_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) & (TABLE_ROWS - 1)


def _index_entries(
    hashes: np.ndarray, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and signs of the index vectors' non-zero entries."""
    for entry in range(_NONZEROS):
        bits = hashes.view(np.int64) >> (16 * entry)
        yield (bits >> 1) & (dimensions - 1), (bits & 1) * 2 - 1


def _accumulate_contexts(table: np.ndarray, texts: pa.Array) -> None:
    text_buffer = concat_texts(texts)
    words = split_words(text_buffer)
    hashes = word_hashes(text_buffer.data, words)
    bigram_starts = words.window_starts(2)
    bigrams = hashes[bigram_starts], hashes[bigram_starts + 1]
    for word, neighbour in (bigrams, bigrams[::-1]):
        row_offsets = _hash_to_row_indices(word) * CONTEXT_DIMENSIONS
        for indices, signs in _index_entries(neighbour, CONTEXT_DIMENSIONS):
            np.add.at(table, row_offsets + indices, signs)


def _word_shape_hashes(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Hash each word's length bucket and the classes of its first, middle and last bytes."""
    lengths = words.ends - words.starts
    shape = np.minimum(lengths // 4, 4).view(np.uint64)
    for offsets in (words.starts, words.starts + lengths // 2, words.ends - 1):
        shape = shape << np.uint64(8) | _BYTE_CLASSES[data[offsets]]
    return splitmix64(shape)
