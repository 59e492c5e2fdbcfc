"""Encode text to token IDs that exactly match ``tokenizers``, without adding special tokens."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Token IDs are stored as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"
)


class Vocabulary(NamedTuple):
    """A tokenizer's JSON definition, added tokens and, if tiktoken-compatible, merge ranks."""

    definition: str
    added: list[str]
    ranks: dict[bytes, int] | None

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a local tokenizer file. Spark ships its contents to the executors."""
        definition = Path(path).read_text("utf-8")
        added_tokens = [
            token["content"]
            for token in json.loads(definition).get("added_tokens") or ()
        ]
        return cls(definition, added_tokens, _extract_merge_ranks(definition))

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes a whole text as packed token IDs.

        tiktoken is several times faster, so it is used whenever the IDs are guaranteed to match.
        """
        tiktoken_encoding = self.ranks and tiktoken.Encoding(
            "corpus",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        @cache
        def load_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode(text: str) -> bytes:
            if tiktoken_encoding and not any(token in text for token in self.added):
                # tiktoken's pre-tokenizer fails on about a million consecutive spaces.
                with suppress(ValueError):
                    ids = tiktoken_encoding.encode_to_numpy(text, disallowed_special=())
                    return ids.astype(ID_TYPE, copy=False).tobytes()
            ids = load_tokenizer().encode(text, add_special_tokens=False).ids
            return np.array(ids, ID_TYPE).tobytes()

        return encode


def _extract_merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Map token bytes to ranks for a plain byte-level BPE, or return None for other tokenizers.

    Merging the pair with the lowest merged ID is equivalent to applying the merge list, provided
    IDs increase along that list and every token's bytes merge back into that token.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config.get("normalizer")
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        return None

    # Printable bytes map to themselves; the rest map to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokenize = Tokenizer.from_str(definition).model.tokenize
    if (
        char_to_byte.keys() <= vocab.keys()
        and all(
            vocab[earlier] < vocab[later] for earlier, later in pairwise(merged_tokens)
        )
        and all(len(tokenize(token)) == 1 for token in merged_tokens)
    ):
        return {
            bytes(map(char_to_byte.get, token)): vocab[token]
            for token in (*char_to_byte, *merged_tokens)
        }
    return None
