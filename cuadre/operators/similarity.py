"""Fuzzy name matching with MinHash LSH, which avoids an all-pairs comparison."""

from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from cuadre.operators.joins import broadcast_if_few
from cuadre.scratch import checkpoint
from cuadre.session import get_shuffle_partitions

NGRAM_SIZE = 3

# MinHash banding (Broder 1997; Indyk and Motwani 1998). Two keys become candidates if all hashes in
# any band match. Long bands keep false positives rare; the target recall sets the number of bands.
_HASHES_PER_BAND = 10
_FALSE_NEGATIVE_RATE = 0.001
_SEED = 20_240_601
_NGRAMS_PER_CHUNK = 1_000

# Buckets with more keys than this are split before candidate pairs are generated.
_LARGE_BUCKET_THRESHOLD = 20

# Approximate limit on the group members that one task handles on each side of a self-join.
TILE_SIZE = 1_000


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Use all shuffle partitions, for stages whose cost Spark can't infer from the input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def tile_count(size_col: str, tile_size: int = TILE_SIZE) -> Column:
    """Return the number of tiles for a group whose size is in ``size_col``."""
    return ceil(col(size_col) / tile_size)


def explode_tile_ids(tile_count_col: str) -> Column:
    """Generate one row per tile ID, from 0 up to but excluding the value of ``tile_count_col``."""
    return explode(sequence(lit(0).cast("bigint"), col(tile_count_col) - 1))


def find_similar_keys(
    keys_df: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``key_a`` < ``key_b`` with a trigram Jaccard ``similarity`` >= ``threshold``.

    The ``key`` column must hold distinct strings of three or more digits and lowercase ASCII
    letters. Similarities are exact and no bucket is truncated. The false negative rate is 0.001 for
    pairs exactly at the threshold, and far lower for more similar pairs.
    """
    # Parsing in base 36 maps each trigram to a unique integer.
    grams = expr(
        f"array_distinct(transform(sequence(1, length(key) - {NGRAM_SIZE - 1}), "
        f"at -> int(conv(substring(key, at, {NGRAM_SIZE}), 36, 10))))"
    )
    gram_sets = checkpoint(
        repartition_for_parallelism(keys_df, "key").select(
            xxhash64("key").alias("id"), "key", grams.alias("grams")
        )
    )
    bucket_members = _drop_singleton_buckets(_assign_lsh_buckets(gram_sets, threshold))
    candidates = _generate_candidate_pairs(
        _split_large_buckets(bucket_members, gram_sets, threshold), tile_size
    )

    overlap = size(array_intersect("left_grams", "right_grams"))
    similarity = overlap / (size("left_grams") + size("right_grams") - overlap)
    return (
        candidates.join(gram_sets.toDF("left_id", "left_key", "left_grams"), "left_id")
        .join(gram_sets.toDF("right_id", "right_key", "right_grams"), "right_id")
        .filter(similarity >= threshold)
        .select(
            least("left_key", "right_key").alias("key_a"),
            greatest("left_key", "right_key").alias("key_b"),
            similarity.alias("similarity"),
        )
    )


def _assign_lsh_buckets(gram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return one (``id``, ``bucket``) row per key and LSH band."""
    band_match_prob = min(threshold**_HASHES_PER_BAND, 1 - _FALSE_NEGATIVE_RATE)
    num_bands = int(np.ceil(np.log(_FALSE_NEGATIVE_RATE) / np.log1p(-band_match_prob)))
    shape = (2, num_bands * _HASHES_PER_BAND)
    xor_masks, multipliers = (
        np.random.default_rng(_SEED).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    def compute_chunk_buckets(gram_lists: pa.Array) -> pa.Array:
        grams = gram_lists.flatten().to_numpy()
        offsets = gram_lists.offsets.to_numpy()
        hashes = (grams.view(np.uint64) ^ xor_masks[:, None]) * multipliers[:, None]
        signatures = np.minimum.reduceat(hashes, offsets[:-1] - offsets[0], axis=1)
        bucket_ids = (
            signatures.reshape(num_bands, -1, len(gram_lists)).sum(axis=1).T.ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(offsets)) * num_bands, bucket_ids.view(np.int64)
        )

    @arrow_udf("array<bigint>")
    def compute_buckets(gram_lists: pa.Array) -> pa.Array:
        chunk_ids = gram_lists.offsets.to_numpy()[1:] // _NGRAMS_PER_CHUNK
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(gram_lists)]
        return pa.concat_arrays(
            [
                compute_chunk_buckets(gram_lists[start:end])
                for start, end in pairwise(boundaries)
            ]
        )

    hashed_grams = transform("grams", lambda gram: xxhash64(gram))
    banded = checkpoint(
        gram_sets.select("id", compute_buckets(hashed_grams).alias("buckets"))
    )
    return banded.select("id", explode("buckets").alias("bucket"))


def _drop_singleton_buckets(bucket_members: DataFrame) -> DataFrame:
    """Keep the rows of buckets with more than one key, and add the bucket size as ``count``."""
    bucket_sizes = checkpoint(
        bucket_members.groupBy("bucket").count().filter("count > 1")
    )
    return checkpoint(bucket_members.join(broadcast_if_few(bucket_sizes), "bucket"))


def _split_large_buckets(
    bucket_members: DataFrame, gram_sets: DataFrame, threshold: float
) -> DataFrame:
    """Split large buckets by their keys' rarest trigrams, without losing any similar pairs.

    Names built from the same template collide because of their shared text. But two keys that meet
    the threshold must share one of their few rarest trigrams (the prefix filter of Chaudhuri et
    al., 2006), and those come from the part in which such names differ.
    """
    is_large = col("count") > _LARGE_BUCKET_THRESHOLD
    large_buckets = bucket_members.filter(is_large)
    if large_buckets.isEmpty():
        return bucket_members
    grams = gram_sets.join(large_buckets, "id", "left_semi").select(
        "id", size("grams").alias("size"), explode("grams").alias("gram")
    )
    # Safe to broadcast: there are at most 36^3 distinct trigrams.
    gram_counts = broadcast(grams.groupBy("gram").agg(count("*").alias("uses")))
    rarity_rank = row_number().over(Window.partitionBy("id").orderBy("uses", "gram"))
    max_mismatches = floor(col("size") * (1 - Decimal(str(threshold))))
    ranked_grams = grams.join(gram_counts, "gram").withColumn("rarity", rarity_rank)
    sub_buckets = large_buckets.join(
        ranked_grams.filter(col("rarity") <= max_mismatches + 1), "id"
    ).select("id", xxhash64("bucket", "gram").alias("bucket"))
    return bucket_members.filter(~is_large).unionByName(
        _drop_singleton_buckets(checkpoint(sub_buckets))
    )


def _generate_candidate_pairs(bucket_members: DataFrame, tile_size: int) -> DataFrame:
    """Return distinct candidate pairs. Buckets that are still large are tiled across tasks."""
    tiled = bucket_members.withColumn("tiles", tile_count("count", tile_size)).select(
        "id",
        "bucket",
        pmod("id", "tiles").alias("own"),
        explode_tile_ids("tiles").alias("other"),
    )
    join_keys = ["bucket", "row", "column"]
    left = repartition_for_parallelism(
        tiled.toDF("left_id", "bucket", "row", "column"), *join_keys
    )
    right = repartition_for_parallelism(
        tiled.toDF("right_id", "bucket", "column", "row"), *join_keys
    )
    pairs = left.join(right, join_keys).filter("left_id < right_id")
    return pairs.select("left_id", "right_id").distinct()
