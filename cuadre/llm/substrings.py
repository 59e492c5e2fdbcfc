"""Substring deduplication: find and remove repeated passages by level-wise doubling.

Every word window contains an *anchor*. At the first level this is its minimizer, the short n-gram
with the smallest hash. Each level doubles the length of only those anchors that occur more than
once, until the anchor spans the window. An anchor depends only on its window's words, so identical
windows pass every level together and there are no false negatives. Adjacent windows usually share
an anchor, so unique text costs about one shuffled hash per fourteen words.

Texts are partitioned once into size-bounded *blocks*, and every level reuses that shuffle. At each
level, a block sends its distinct anchors as packed arrays to size-bounded *buckets*, which return
the positions of the repeated ones. This limits skew: a passage found in a third of all documents
costs one entry per block, and only one copy of a heavily duplicated text is shuffled. Windows are
compared by 64-bit hash, so a false positive has to pass every level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, when, xxhash64
from pyspark.sql.types import StructType

from cuadre.llm.words import (
    ROW_OVERHEAD_BYTES,
    as_struct,
    iter_chunks,
    concat_texts,
    count_between,
    window_coverage_mask,
    is_repeated,
    split_words,
    window_hashes,
    word_hashes,
)
from cuadre.operators.joins import broadcast_if_few
from cuadre.scratch import checkpoint

BLOCK_BYTES = 6 << 20

# Shorter n-grams repeat by chance too often to be useful for pruning.
_MIN_ANCHOR_WORDS = 6
_PROBE_SCHEMA = (
    "bucket long, block long, hashes array<long>, places array<int>, known array<int>"
)
_REPEATS_SCHEMA = "block long, places array<int>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs_df: DataFrame, window_words: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words``,
    ``n_removed``, and the ``removed`` word index ranges (end exclusive). Repeats are detected on
    the input, including within a document, and all occurrences are removed, even the first. A word
    is removed with its trailing whitespace. Texts shorter than a window are unchanged. Duplicate
    rows count as repeats. The ID may be null and does not affect matching.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    blocks, num_blocks, common_docs_df = _partition_into_blocks(docs_df, block_bytes)
    lengths = anchor_lengths(window_words)
    repeats_df = None
    for level, length in enumerate(lengths, start=1):
        anchors_per_word = 2 / (window_words - length + 2)
        probe_fn = _make_probe_fn(
            lengths[:level], window_words, math.ceil(num_blocks * anchors_per_word)
        )
        probes_df = _apply_per_block(blocks, repeats_df, probe_fn, _PROBE_SCHEMA)
        repeats_df = probes_df.groupBy("bucket").applyInArrow(
            _find_repeated_positions, _REPEATS_SCHEMA
        )

    def deduplicate_block(texts: pa.Table, repeated_positions: np.ndarray) -> pa.Table:
        return _remove_repeated_windows(texts, repeated_positions, window_words).filter(
            pc.invert(texts["common"])
        )

    def deduplicate_common_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_positions = np.empty(0, np.int32)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield from _remove_repeated_windows(
                    pa.table(batch[chunk]), empty_positions, window_words
                ).to_batches()

    fields = [docs_df.select("doc_id").schema[0], *StructType.fromDDL(_RESULT_SCHEMA)]
    schema = StructType(fields).toNullable()
    return _apply_per_block(blocks, repeats_df, deduplicate_block, schema).union(
        common_docs_df.mapInArrow(deduplicate_common_docs, schema)
    )


def anchor_lengths(window_words: int) -> list[int]:
    """Return the anchor length for each level, doubling each time and capped at the window size."""
    min_length = window_words
    while min_length >= 2 * _MIN_ANCHOR_WORDS:
        min_length = math.ceil(min_length / 2)
    lengths = [min_length]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))
    return lengths


def _partition_into_blocks(
    docs_df: DataFrame, block_bytes: int
) -> tuple[GroupedData, int, DataFrame]:
    """Hash-partition the texts and return the blocks, the block count and the excluded rows.

    A text with enough duplicates to skew its block is flagged ``common``. All its windows are
    repeated, so its rows skip the lookup and the shuffle. One copy with a null ID is added to the
    block so that other texts can match it. Block assignment depends only on content, so it is
    deterministic across task retries.
    """
    texts_df = docs_df.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts_df = texts_df.withColumn("digest", xxhash64("text"))
    row_bytes = octet_length("text") + ROW_OVERHEAD_BYTES
    is_common = (count("*") > 1) & (F.sum(row_bytes) > block_bytes // 4)
    shuffle_bytes = when(is_common, F.max(row_bytes)).otherwise(F.sum(row_bytes))
    sizes_df = checkpoint(
        texts_df.groupBy("digest").agg(
            is_common.alias("common"), shuffle_bytes.alias("bytes")
        )
    )
    num_blocks = math.ceil((sizes_df.agg(F.sum("bytes")).first()[0] or 1) / block_bytes)
    common_digests_df = broadcast_if_few(sizes_df.filter("common").select("digest"))
    regular_docs_df = texts_df.join(
        common_digests_df, "digest", "left_anti"
    ).withColumn("common", lit(False))
    common_docs_df = texts_df.join(common_digests_df, "digest", "left_semi").withColumn(
        "common", lit(True)
    )
    combined_df = regular_docs_df.unionByName(
        common_docs_df.drop("doc_id").distinct(), allowMissingColumns=True
    )
    blocks_df = combined_df.selectExpr(
        f"pmod(digest, {num_blocks}) AS block", "common", "doc_id", "text"
    )
    return blocks_df.groupBy("block"), num_blocks, common_docs_df.drop("digest")


def _apply_per_block(
    blocks: GroupedData,
    repeats_df: DataFrame | None,
    block_fn: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``block_fn`` to each block's texts and the repeated positions from the previous level.

    A position is a word's index within its block. Texts are sorted, with common texts last, so
    positions are stable across levels and task retries.
    """

    def sort_texts(texts: pa.Table) -> pa.Table:
        return texts.sort_by([("common", "ascending"), ("text", "ascending")])

    def apply_first_level(texts: pa.Table) -> pa.Table:
        return block_fn(sort_texts(texts), None)

    def apply_with_repeats(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        return block_fn(sort_texts(texts), _flatten_to_numpy(repeats["places"]))

    if repeats_df is None:
        return blocks.applyInArrow(apply_first_level, schema)
    return blocks.cogroup(repeats_df.groupBy("block")).applyInArrow(
        apply_with_repeats, schema
    )


def _make_probe_fn(
    lengths: Sequence[int], window_words: int, num_buckets: int
) -> Callable:
    """Return a function that builds a block's probes for anchor length ``lengths[-1]``."""

    def build_probes(
        texts: pa.Table, repeated_positions: np.ndarray | None
    ) -> pa.Table:
        buffer = concat_texts(texts["text"].combine_chunks())
        words = split_words(buffer)
        hashes = window_hashes(word_hashes(buffer.data, words), lengths[0])
        starts = words.window_starts(window_words)
        anchors = _sliding_argmin(hashes, window_words - lengths[0] + 1)[starts]
        for length, next_length in pairwise(lengths):
            if next_length == lengths[-1]:
                is_candidate = _repeated_anchor_mask(
                    repeated_positions, texts, words.bounds
                )[anchors]
                starts = starts[is_candidate]
                anchors = anchors[is_candidate]
            can_extend_right = anchors + next_length <= starts + window_words
            anchors = np.where(
                can_extend_right, anchors, np.maximum(anchors - length, starts)
            )
            hashes = window_hashes(hashes, next_length, length)

        positions = np.flatnonzero(np.bincount(anchors)).astype(np.int32)
        hashes = hashes[positions]
        # Anchors repeated within this block need no lookup; send one copy for other blocks to match.
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        bucket_ids = ((unique_hashes >> np.uint64(32)) % np.uint64(num_buckets)).view(
            np.int64
        )
        probes = _collect_arrays_by_key(
            "bucket",
            bucket_ids,
            hashes=unique_hashes.view(np.int64),
            places=positions[first_indices],
        )
        local_repeats = positions[is_repeated(hashes)]
        offsets = np.linspace(0, len(local_repeats), len(probes) + 1).astype(np.int32)
        block_ids = texts["block"].take(np.zeros(len(probes), np.int32))
        return probes.add_column(1, "block", block_ids).append_column(
            "known", pa.ListArray.from_arrays(offsets, local_repeats)
        )

    return build_probes


def _find_repeated_positions(probes: pa.Table) -> pa.Table:
    """Return the repeated anchor positions in a bucket's probes, grouped by block."""

    def get_source_blocks(column: str) -> np.ndarray:
        counts = pc.list_value_length(probes[column]).to_numpy()
        return np.repeat(probes["block"].to_numpy(), counts)

    repeated_mask = is_repeated(_flatten_to_numpy(probes["hashes"]))
    block_ids = np.concatenate(
        [get_source_blocks("places")[repeated_mask], get_source_blocks("known")]
    )
    positions = np.concatenate(
        [
            _flatten_to_numpy(probes["places"])[repeated_mask],
            _flatten_to_numpy(probes["known"]),
        ]
    )
    return _collect_arrays_by_key("block", block_ids, places=positions)


def _remove_repeated_windows(
    texts: pa.Table, repeated_positions: np.ndarray, window_words: int
) -> pa.Table:
    buffer = data, bounds = concat_texts(texts["text"].combine_chunks())
    words = split_words(buffer)
    starts = words.window_starts(window_words)
    is_removed = window_coverage_mask(
        starts[_repeated_anchor_mask(repeated_positions, texts, words.bounds)[starts]],
        window_words,
        words.bounds[-1],
    )

    # Find contiguous spans of removed words, split at text boundaries.
    is_boundary = np.diff(is_removed, prepend=False, append=False)
    is_boundary[words.bounds] = True
    span_starts = np.flatnonzero(is_boundary[:-1] & is_removed)
    span_ends = np.flatnonzero(is_boundary[1:] & is_removed) + 1
    text_indices = np.searchsorted(words.bounds, span_starts, side="right") - 1

    keep_mask = np.ones(len(data), bool)
    keep_mask[bounds[1:] - 1] = False
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[span_ends], bounds[text_indices + 1] - 1
    )
    for start, end in zip(
        words.starts[span_starts].tolist(), byte_ends.tolist(), strict=True
    ):
        keep_mask[start:end] = False
    lengths = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int32)
    offsets = pa.py_buffer(np.cumsum(np.append(0, lengths), dtype=np.int32))
    spans = as_struct(
        start=span_starts - words.bounds[text_indices],
        end=span_ends - words.bounds[text_indices],
    )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "text": pa.StringArray.from_buffers(
                len(texts), offsets, pa.py_buffer(data[keep_mask])
            ),
            "n_words": words.counts(),
            "n_removed": count_between(is_removed, words.bounds),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(span_starts, words.bounds), spans
            ),
        }
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    packed_minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_size += step
    return (packed_minima & np.uint64(0xFFFFFFFF)).view(np.int64)


def _repeated_anchor_mask(
    repeated_positions: np.ndarray, texts: pa.Table, word_bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in a block at which a repeated anchor starts."""
    first_common_word = word_bounds[np.count_nonzero(~texts["common"].to_numpy())]
    mask = np.arange(word_bounds[-1]) >= first_common_word
    mask[repeated_positions[repeated_positions < first_common_word]] = True
    return mask


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _collect_arrays_by_key(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group by key and collect each column's values into an array."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    offsets = np.append(group_starts, len(keys))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table({key_name: keys[order[group_starts]], **list_columns})
