"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Row ``i`` of ``n`` maps to position ``permute(i)``, giving shard ``position % shards`` and slot
``position // shards``. The position depends only on ``i``, ``n`` and the seed, and shard sizes
differ by at most one row. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cuadre.operators.ordered import add_running_totals
from cuadre.scratch import checkpoint

FEISTEL_ROUNDS = 6


def permute(index: Column, count: int, seed: int = 0) -> Column:
    """Apply a seeded permutation of the integers 0 to ``count - 1`` (Black and Rogaway, 2002).

    The Feistel network's domain size is ``count`` rounded up to a perfect square. Out-of-range
    results are permuted again until they are in range (cycle walking). A walk never revisits a
    value, so its length is bounded by the number of out-of-range values. Spark's ``aggregate``
    cannot exit early, so steps are batched and a finished walk skips whole batches.
    """
    side_length = math.isqrt(max(count - 1, 0)) + 1
    modulus = lit(side_length).cast("long")

    def apply_round(value: Column, round_number: Column) -> Column:
        left = call_function("div", value, modulus)
        right = value % modulus
        round_hash = pmod(
            xxhash64(lit(seed).cast("long"), round_number, right), modulus
        )
        return right * modulus + (left + round_hash) % modulus

    def apply_feistel(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, apply_round)

    iterations = sequence(lit(0), lit(math.isqrt(side_length * side_length - count)))

    def repeat_until_in_range(
        step_fn: Callable[[Column], Column],
    ) -> Callable[[Column], Column]:
        def step_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < count, value).otherwise(step_fn(value))

        return lambda start: aggregate(iterations, start, step_if_out_of_range)

    run_batch = repeat_until_in_range(apply_feistel)
    permuted = apply_feistel(index.cast("long"))
    return when(permuted < count, permuted).otherwise(
        repeat_until_in_range(run_batch)(permuted)
    )


def assign_shards(
    df: DataFrame, order_by: Sequence[str], num_shards: int, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns to ``df``, replacing any existing ones.

    Rows are numbered by ``order_by``, nulls first, so the result is independent of partitioning.
    Rows that tie on ``order_by``, such as duplicates, each get a slot in arbitrary order. Empty
    input returns an empty result. All columns are shuffled by the sort, so keep rows narrow.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    # The tie-breaker ID lets a skewed sort key be split across several range partitions.
    sort_keys = [col(name).alias(f"key_{i}") for i, name in enumerate(order_by)]
    keyed_df = checkpoint(
        df.select(
            *sort_keys,
            monotonically_increasing_id().alias("tie"),
            struct("*").alias("row"),
        )
    )
    numbered_df = add_running_totals(
        keyed_df, [], keyed_df.columns[:-1], {"number": lit(1)}
    )
    permuted_df = numbered_df.select(
        "row", permute(col("number") - 1, keyed_df.count(), seed).alias("at")
    )
    passthrough_columns = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return permuted_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        expr(f"CAST(at % {num_shards} AS int) AS shard"),
        expr(f"at div {num_shards} AS slot"),
    )


def shard_manifest(docs_df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Build a manifest with the ``shard``, ``slot`` and text metadata of each input row.

    The metadata is ``doc_id``, ``text_md5``, ``text_crc32`` and ``size`` (UTF-8 bytes plus 1 for a
    newline). IDs may be null or duplicated. The text itself is not shuffled.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = docs_df.select(
        "doc_id",
        md5(text_bytes).alias("text_md5"),
        crc32(text_bytes).alias("text_crc32"),
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
    )
    return assign_shards(metadata_df, ["doc_id", "text_md5"], num_shards, seed)


def write_shards(
    docs_df: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet under ``output_dir/shard=N``.

    ``output_dir`` must not exist. Reading a shard's files in name order yields rows in slot order.
    """
    texts_df = docs_df.select(
        "doc_id", coalesce("text", lit("")).alias("text")
    ).distinct()
    manifest_df = shard_manifest(docs_df, num_shards, seed).withColumnRenamed(
        "doc_id", "listed_id"
    )
    join_condition = expr("doc_id <=> listed_id AND md5(text) = text_md5")
    (
        manifest_df.join(texts_df, join_condition)
        .select("shard", "slot", "doc_id", "text")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )
