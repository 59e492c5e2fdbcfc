"""Tests for tokenizer parity, bin packing optimality and sequence packing round trips."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cuadre.llm import queries
from cuadre.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from cuadre.llm.packing import (
    assemble_sequences,
    default_tokenizer_path,
    tokenize_into_pieces,
    pack_pieces,
)
from cuadre.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    table,
    collect_sorted,
)

FRAGMENTS = [
    "a",
    "Z",
    "é",
    "7",
    " ",
    "  ",
    "\n",
    " ",
    "'s",
    "'",
    "!",
    "漢",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    vocabulary = Vocabulary.from_file(default_tokenizer_path())
    assert vocabulary.ranks
    return vocabulary.encoder()


def unpack_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count, using bitmask DP over (bin count, last bin load) per subset."""
    dp = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (*dp[subset ^ 1 << i], s) for i, s in enumerate(sizes) if subset >> i & 1
        ]
        dp.append(
            min(
                (n, t + s) if t + s <= capacity else (n + 1, s)
                for n, t, s in candidates
            )
        )
    return dp[-1][0]


@settings(deadline=None, database=None, max_examples=1000)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_token_ids_match_reference_tokenizer(encode, ids_of, text):
    assert unpack_ids(encode(text)) == ids_of(text)


def test_encodes_long_whitespace_run(encode, ids_of):
    text = " " * 1_100_000 + "end"
    assert unpack_ids(encode(text)) == ids_of(text)


def test_supports_word_bpe_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert unpack_ids(Vocabulary.from_file(path).encoder()("Two  Words")) == expected


def test_unbounded_search_is_optimal():
    rng, num_improved = random.Random(0), 0
    for _ in range(500):
        low, high = rng.choice([(1, 40), (5, 20), (8, 16), (9, 22)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = complete_bins(sizes, 40, math.inf)
        assert sorted(size for contents in bins for size in contents) == sorted(sizes)
        assert all(sum(contents) <= 40 for contents in bins)
        assert (
            bin_count_lower_bound(sizes, 40)
            <= len(bins)
            == optimal_bin_count(sizes, 40)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 40))
    assert num_improved > 5


def test_bounded_search_packs_all_items_and_outperforms_best_fit():
    sizes = random.Random(0).choices(range(300, 900), k=1500)
    assert len(complete_bins(sizes, 2048, 0)) == len(best_fit_decreasing(sizes, 2048))
    bins = complete_bins(sizes, 2048, 2 * len(sizes))
    assert sorted(size for contents in bins for size in contents) == sorted(sizes)
    assert len(bins) < 0.98 * len(best_fit_decreasing(sizes, 2048))


def test_packing_round_trip_preserves_documents(spark, ids_of):
    rows = [
        *((i, make_text(i, i)) for i in range(150)),
        *[(150, "hot")] * 90,
        *EDGE_CASE_ROWS,
    ]
    rows += [(200 + n, " a" * n) for n in (255, 256, 511)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), default_tokenizer_path(), sequence_length=256
    )
    packed_df = pack_pieces(pieces_df, sequence_length=256, group_pieces=200)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        len(unpack_ids(row.ids)) == row.length <= 256 for row in sequences.values()
    )

    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            unpack_ids(sequences[p.sequence_id].ids)[p.offset :][: p.length],
        )
        for p in packed_df.collect()
    ]
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*ids_of(text), 0]
        boundaries = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        expected += [
            (doc_id, i, start, ids[start:end])
            for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert sort_rows(actual) == sort_rows(expected)


def test_packs_sample_contiguously_with_high_utilization(spark, sample, ids_of):
    pieces = queries.packed_pieces(spark, sample).orderBy("offset").collect()
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets and total <= 2048
    assert len(sequences) <= 1.005 * sum(piece.length for piece in pieces) / 2048
    texts = dict(
        collect_sorted(queries.read_table(spark, sample, "documents"), "doc_id", "text")
    )
    for piece in pieces[::10]:
        ids = [*ids_of(texts[piece.doc_id]), 0][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, ID_TYPE))


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "length int, offset string, serial string, group string"
    packed_df = pack_pieces(
        table(spark, [(3, "x", "y", None), (5, "x", "y", None)], schema), 8
    )
    assert collect_sorted(packed_df) == [(3, "y", None, 0, 5), (5, "y", None, 0, 0)]
    with pytest.raises(PythonException, match="1 to 8 tokens"):
        pack_pieces(table(spark, [(9, "x", "y", "z")], schema), 8).collect()


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), default_tokenizer_path())
        ).count()
        == 0
    )
