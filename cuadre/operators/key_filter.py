"""A Bloom filter on keys, used to drop non-matching rows before a shuffle.

The filter is a table of 64-bit words that Spark aggregates and broadcasts. Its size is bounded:
the false positive rate grows with the number of keys, but there are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cuadre.scratch import checkpoint

# An 8 MB bit array, which gives a false positive rate of about 5% at ten million keys.
MAX_WORDS = 1 << 20


def _word_sql(key_hash: str) -> str:
    return f"pmod({key_hash}, {MAX_WORDS})"


def _bits_sql(key_hash: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return f"({' | '.join(bits)})"


def _words_sql(hashes: str) -> str:
    return (
        f"SELECT {_word_sql('_hash')} AS _word, bit_or({_bits_sql('_hash')}) AS _bits "
        f"FROM ({hashes}) GROUP BY {_word_sql('_hash')}"
    )


def _lookup_sql(key: str) -> tuple[str, str]:
    """Return SQL for the condition joining a row to its filter word and for the membership test."""
    key_hash = f"xxhash64({key})"
    return (
        f"_word <=> {_word_sql(key_hash)}",
        f"({_bits_sql(key_hash)} & ~coalesce(_bits, 0)) = 0",
    )


def _duplicate_hashes_sql(table: str, key: str) -> str:
    hashes = f"SELECT xxhash64({key}) AS _hash FROM {table}"
    return f"SELECT _hash FROM ({hashes}) GROUP BY _hash HAVING count(*) > 1"


def flag_possible_duplicates_sql(table: str, key: str, flag_col: str) -> str:
    """Return a query that adds ``flag_col``, which is false only if the row's key is unique.

    Only the key hashes are shuffled.
    """
    join_condition, might_contain = _lookup_sql(key)
    return (
        f"SELECT /*+ BROADCAST(words) */ given.*, {might_contain} AS {flag_col} FROM {table} given "
        f"LEFT JOIN ({_words_sql(_duplicate_hashes_sql(table, key))}) words ON {join_condition}"
    )


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on column ``key``, including nulls. Apply only to columns of the same type."""

    key: str
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyFilter:
        """Build a filter from all keys in ``rows``."""
        return cls._of_hashes(
            f"SELECT xxhash64({key}) AS _hash FROM {{rows}}", rows, key
        )

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: str) -> KeyFilter:
        """Build a filter from the duplicate keys in ``rows``."""
        return cls._of_hashes(_duplicate_hashes_sql("{rows}", key), rows, key)

    @classmethod
    def _of_hashes(cls, hashes: str, rows: DataFrame, key: str) -> KeyFilter:
        return cls(
            key, checkpoint(rows.sparkSession.sql(_words_sql(hashes), rows=rows))
        )

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._sifted(rows, True)

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``possible``: rows whose key is definitely not in the filter."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        join_condition, might_contain = map(expr, _lookup_sql(self.key))
        joined = rows.join(broadcast(self.words), join_condition, "left")
        return joined.filter(might_contain == keep_matches).drop(*self.words.columns)
