"""Vectorized word splitting and window hashing, using NumPy arrays over UTF-8 text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# Texts are processed in chunks of about this size to bound memory and improve CPU cache locality.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 48


class TextBuffer(NamedTuple):
    """Concatenated texts. Text ``i`` and its one-byte separator span ``bounds[i : i + 2]``."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Byte ranges of words in a buffer. ``bounds[i : i + 2]`` is the word range of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        max_starts = np.repeat(self.bounds[1:] - length, self.counts())
        return np.flatnonzero(np.arange(len(max_starts)) <= max_starts)


def concat_texts(texts: pa.Array, separator: bytes = b"\n") -> TextBuffer:
    """Concatenate the texts into one buffer, each followed by ``separator``."""
    binary_type = pa.large_binary()
    joined = pc.binary_join_element_wise(
        texts.cast(binary_type).fill_null(b""),
        pa.scalar(b"", binary_type),
        pa.scalar(separator, binary_type),
    )
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return TextBuffer(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def split_words(texts: TextBuffer) -> WordSpans:
    """Split on ASCII whitespace bytes, which never occur inside a multi-byte UTF-8 sequence."""
    is_word_byte = (texts.data != 0x20) & (texts.data - np.uint8(0x09) > 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(starts, ends, np.searchsorted(starts, texts.bounds))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that mixes all their bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of hashes or small integers."""
    return splitmix64(
        left * _HASH_MULTIPLIER + np.asarray(right).astype(np.uint64, copy=False)
    )


def word_hashes(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    starts = words.starts
    lengths = words.ends - words.starts
    hashes = combine_hashes(
        lengths.view(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending_words = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_lengths = lengths[pending_words] - offset
        next_bytes = (
            uint64_view[starts[pending_words] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_lengths, 8)]
        )
        hashes[pending_words] = combine_hashes(hashes[pending_words], next_bytes)
        pending_words = pending_words[remaining_lengths > 8]
    for i in pending_words:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : words.ends[i]])
    return hashes


def window_hashes(
    hashes: np.ndarray, target_length: int, current_length: int = 1
) -> np.ndarray:
    """Extend sliding-window hashes from ``current_length`` words to ``target_length`` words."""
    while current_length < target_length:
        step = min(current_length, target_length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length += step
    return hashes


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def window_coverage_mask(starts: np.ndarray, length: int, num_words: int) -> np.ndarray:
    """Return a mask of the words covered by ``length``-word windows. ``starts`` must be unique."""
    deltas = np.zeros(num_words + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def count_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the set flags between each pair of consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def iter_chunks(*columns: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    # Arrow's allocator would otherwise retain memory from earlier batches.
    pa.default_memory_pool().release_unused()
    row_bytes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns
    )
    chunk_ids = np.cumsum(row_bytes + ROW_OVERHEAD_BYTES, dtype=np.int64) // CHUNK_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(row_bytes)]))


def apply_text_udf(
    chunk_fn: Callable[..., pa.Array], result_type: str, *columns: str
) -> Column:
    """Apply ``chunk_fn`` to text columns as an Arrow UDF, one chunk of rows at a time."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunks(*text_columns):
                yield chunk_fn(*(column[chunk] for column in text_columns))

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it for a filter on its result.
    text_udf = arrow_udf(apply_in_chunks, result_type).asNondeterministic()
    return text_udf(*(col(name).cast("string") for name in columns))


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def as_struct(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], [*fields]
    )


def word_count(column: str) -> Column:
    """Count the words in each row of a text column."""
    return apply_text_udf(
        lambda texts: pa.array(split_words(concat_texts(texts)).counts()),
        "long",
        column,
    )
