"""Join helpers: size-checked broadcasts, null-safe joins and hot key salting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from cuadre.session import (
    estimate_size_bytes,
    create_literal_table,
    get_shuffle_partitions,
)

BROADCAST_MAX_BYTES = 8 * 1024 * 1024
BROADCAST_MAX_ROWS = 250_000

# Target number of rows per salt value of a hot key.
ROWS_PER_SALT = 10_000

# Only this many of the most frequent keys are salted; any other key has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

# Approximate maximum number of rows per ``grouped_join`` partition.
ROWS_PER_SLICE = 400_000

_SLICES_SCHEMA = (
    StructType().add("_group", "string").add("_first", "long").add("_slices", "long")
)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``max_bytes``, to avoid a shuffle.

    Intended for tables read directly from files, whose size Spark knows without running a job.
    """
    return broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def broadcast_if_few(keys: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Count checkpointed ``keys`` and add a broadcast hint if there are at most ``max_rows``."""
    return broadcast(keys) if keys.count() <= max_rows else keys


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left or anti join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``rows`` to a ``lookup`` that grows with the data, salting hot keys.

    Rows with a hot key, including the null key, are salted by a hash of the ``spread_by`` column,
    and the matching lookup row is replicated once per salt. Other keys are not split.
    Key frequencies are counted first, so ``rows`` should be stored or checkpointed. Alternatively,
    pass as ``keys`` a materialized table with the same key frequencies.
    """
    if (
        estimate_size_bytes(lookup)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        # Spark automatically broadcasts a lookup this small, so key skew doesn't matter.
        return rows.join(lookup, list(on), how)

    key_hash = xxhash64(*on)
    max_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    required_salts = ceil(col("count") / rows_per_salt)
    hot_keys = broadcast(
        (rows if keys is None else keys)
        .groupBy(key_hash.alias("_key"))
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_key")
        .limit(_MAX_HOT_KEYS)
        .select("_key", least(required_salts, lit(max_salts)).alias("_salts"))
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", expr(salt_sql)).drop(
            "_key", "_salts"
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64(`{spread_by}`), coalesce(_salts, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def grouped_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    group: Column,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Left join like ``salted_join``, with each output partition holding a single ``group``.

    One shuffle of ``rows`` serves both the join and a partitioned write. ``group`` should have low
    cardinality, such as a month. Large groups are split into partitions by a hash of ``spread_by``,
    and each partition receives the lookup rows it needs. ``rows`` is scanned three times, so it
    should be materialized.
    """
    spark = rows.sparkSession
    with_group = rows.withColumn("_group", group.cast("string"))
    group_sizes = with_group.groupBy("_group").count().collect()
    partition_counts = {
        name: math.ceil(size / rows_per_slice) for name, size in group_sizes
    }
    offsets = accumulate(partition_counts.values(), initial=0)
    num_partitions = sum(partition_counts.values()) or 1
    partition_ranges = create_literal_table(
        spark,
        list(zip(partition_counts, offsets, partition_counts.values())),
        _SLICES_SCHEMA,
    )
    with_partition_id = (
        join_null_safe(with_group, broadcast(partition_ranges), ["_group"], "left")
        .withColumn(
            "_slice", expr(f"int(_first + pmod(xxhash64(`{spread_by}`), _slices))")
        )
        .drop(*_SLICES_SCHEMA.names)
    )
    partitioned_rows = with_partition_id.repartitionById(num_partitions, "_slice")
    if estimate_size_bytes(lookup) <= spark._jconf.autoBroadcastJoinThreshold():
        return partitioned_rows.join(broadcast(lookup), list(on), "left").drop("_slice")

    replicated_lookup = (
        with_partition_id.select(*on, "_slice").distinct().join(lookup, list(on))
    )
    copartitioned_lookup = replicated_lookup.repartitionById(
        num_partitions, "_slice"
    ).hint("shuffle_hash")
    return partitioned_rows.join(copartitioned_lookup, [*on, "_slice"], "left").drop(
        "_slice"
    )


def add_row_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a row id that is unique even for duplicate rows and safe to use as a shuffle key.

    A retried task may receive its rows in a different order. If that changed their ids, a shuffle
    would duplicate some rows and lose others, so each partition is first sorted by content hash.
    """
    hashed = rows.withColumn(id_column, xxhash64(to_json(struct("*"))))
    return hashed.sortWithinPartitions(id_column).withColumn(
        id_column, monotonically_increasing_id()
    )


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    keys: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join ``rows`` to checkpointed ``groups`` on null-safe keys, handling skewed group sizes.

    ``groups`` is broadcast if it has at most ``max_broadcast_rows`` rows. Otherwise large groups
    are salted, even if their rows are identical. ``keys`` is used to detect those groups: it should
    be cheap to scan and contain the ``on`` columns of every row.
    """
    if groups.count() <= max_broadcast_rows:
        return join_null_safe(rows, broadcast(groups), on, "left")
    group_key = struct(*on).alias("_group")
    keyed_rows = add_row_id(rows, "_serial").select("*", group_key)
    lookup = groups.select("*", group_key).drop(*on)
    joined = salted_join(
        keyed_rows, lookup, ["_group"], "_serial", keys=keys.select(group_key)
    )
    return joined.drop("_group", "_serial")
