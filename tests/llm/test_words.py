"""Test vectorized tokenization and window hashing against a Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm import words
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab é\n\t\x00\x1c ", max_size=90), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, length):
    concatenated = words.concat_texts(pa.array(["skipped", *texts], pa.string())[1:])
    word_spans = words.split_words(concatenated)
    hashes = words.window_hashes(
        words.word_hashes(concatenated.data, word_spans), length
    )
    hashes = hashes[word_spans.window_starts(length)].tolist()
    tokenized_docs = [split_words(text) for text in texts]
    windows = [
        tuple(tokens[i : i + length])
        for tokens in tokenized_docs
        for i in range(len(tokens) - length + 1)
    ]
    assert word_spans.counts().tolist() == list(map(len, tokenized_docs))
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_word_hash_depends_on_every_byte():
    variants = {
        "a" * i + "b" + "a" * (n - i) for n in (7, 8, 47, 48, 200) for i in range(n + 1)
    }
    concatenated = words.concat_texts(pa.array([" ".join(variants)]))
    assert len(
        np.unique(words.word_hashes(concatenated.data, words.split_words(concatenated)))
    ) == len(variants)


def test_chunks_cover_every_row_once():
    texts = pa.array(["x" * 400_000, None, "x" * 3_000_000, "", "x" * 700_000])
    chunks = list(words.iter_chunks(texts))
    assert len(chunks) > 1
    assert [row for chunk in chunks for row in range(5)[chunk]] == list(range(5))
