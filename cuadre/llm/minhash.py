"""Spark column expressions for shingle sets and their MinHash LSH buckets.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), so each shingle is hashed once regardless of the signature length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from cuadre.llm.words import (
    as_struct,
    combine_hashes,
    concat_texts,
    apply_text_udf,
    splitmix64,
    split_words,
    window_hashes,
    word_hashes,
)

_MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A
    shorter text is a single shingle, and a text without words has none. Two texts are *linked*
    (near duplicates) if the Jaccard similarity of their shingle sets is at least ``percent``
    percent. ``miss`` approximately bounds the false-negative rate: the probability that a pair
    exactly at the threshold shares none of its ``bands`` buckets.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    miss: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent"
            )
        if not self.band_rows():
            raise ValueError(
                f"{self.bands} bands are too few for {self.percent} percent"
            )

    def band_rows(self) -> int:
        """Return the most rows per band that ``miss`` allows, which minimizes false positives."""
        miss_rates = (
            1 - (self.percent / 100) ** np.arange(1, _MAX_BAND_ROWS + 1)
        ) ** self.bands
        return int((miss_rates <= self.miss).sum())

    def summary(self, column: str) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit shingle set ``fingerprint`` and ``buckets``."""
        probes = probe_order(self.bands * self.band_rows())

        def summarize_batch(texts: pa.Array) -> pa.Array:
            shingle_sets = self.sets(texts)
            bands = compute_signatures(shingle_sets, probes).reshape(
                len(shingle_sets), self.bands, -1
            )
            bucket_keys = np.arange(1, self.bands + 1, dtype=np.uint64)
            for row in range(bands.shape[2]):
                bucket_keys = combine_hashes(bucket_keys, bands[:, :, row])
            offsets = np.arange(len(shingle_sets) + 1) * self.bands
            return as_struct(
                n_shingles=[len(shingles) for shingles in shingle_sets],
                fingerprint=[
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                buckets=pa.ListArray.from_arrays(
                    offsets, bucket_keys.view(np.int64).ravel()
                ),
            )

        return apply_text_udf(
            summarize_batch,
            "n_shingles long, fingerprint binary, buckets array<long>",
            column,
        )

    def shingles(self, column: str) -> Column:
        """Return each text's shingle set as an array of hashes."""

        def shingle_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [s.view(np.int64) for s in self.sets(texts)], pa.list_(pa.int64())
            )

        return apply_text_udf(shingle_batch, "array<long>", column)

    def linked(self, left: str, right: str) -> Column:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""

        def meets_threshold(a: np.ndarray, b: np.ndarray) -> bool:
            overlap = len(np.intersect1d(a, b, assume_unique=True))
            return overlap > 0 and 100 * overlap >= self.percent * (
                len(a) + len(b) - overlap
            )

        def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                map(meets_threshold, self.sets(left_texts), self.sets(right_texts)),
                pa.bool_(),
            )

        return apply_text_udf(compare_batch, "boolean", left, right)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        concatenated = concat_texts(texts)
        words = split_words(concatenated)
        is_upper = concatenated.data - np.uint8(ord("A")) < 26
        hashes = word_hashes(concatenated.data + is_upper * np.uint8(0x20), words)
        shingle_hashes = window_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(window_hashes(hashes[start:end], end - start))
            else:
                shingles = np.sort(shingle_hashes[start : end - self.shingle_words + 1])
                shingle_sets.append(
                    shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
                )
        return shingle_sets


def probe_order(n_bins: int) -> np.ndarray:
    """Return each bin's pseudorandom probe sequence for densification, shared by all texts."""
    sort_keys = splitmix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
    return np.argsort(sort_keys.reshape(n_bins, n_bins), axis=1).astype(np.int32)


def compute_signatures(
    shingle_sets: list[np.ndarray], probes: np.ndarray
) -> np.ndarray:
    """Return one signature per sorted shingle set: the minimum hash in each bin of the hash range.

    An empty bin copies the first originally non-empty bin in its probe sequence. An empty set has
    an all-zero signature.
    """
    n_bins = len(probes)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    slots = (((hashes >> np.uint64(32)) * np.uint64(n_bins)) >> np.uint64(32)).view(
        np.int64
    )
    slots += np.repeat(np.arange(len(shingle_sets)) * n_bins, sizes)
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    values = np.zeros(len(shingle_sets) * n_bins, np.uint64)
    filled = np.zeros(len(shingle_sets) * n_bins, bool)
    values[slots[min_indices]], filled[slots[min_indices]] = hashes[min_indices], True

    empty_slots = np.flatnonzero(~filled & np.repeat(sizes > 0, n_bins))
    for probed_bins in probes.T:
        if not len(empty_slots):
            break
        empty_bins = empty_slots % n_bins
        source_slots = empty_slots - empty_bins + probed_bins[empty_bins]
        found = filled[source_slots]
        values[empty_slots[found]] = values[source_slots[found]]
        empty_slots = empty_slots[~found]
    return values.reshape(len(shingle_sets), n_bins)
