"""Bounded, hash-based sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest values of the 64-bit hash ``hash_col``.

    A plain sort and limit would send ``limit`` rows from every partition to a single task. To avoid
    that, the rows are counted first, and only the low end of the hash range is sorted.
    """
    row_count, min_hash = df.agg(count("*"), F.min(hash_col)).first()
    oversample_size = 2 * limit + 100
    if row_count > oversample_size:
        df = df.filter(
            hash_col <= max(min_hash, 2**64 * oversample_size // row_count - 2**63)
        )
    return df.orderBy(hash_col).limit(limit)
