"""Skew-tolerant running totals and lag/lead for groups of any size.

A plain window sorts each group in one task, which doesn't scale to hot keys such as the walk-in
buyer or a whole category. Here the rows are range-partitioned by group and sort order into evenly
sized partitions, so a large group spans many of them. Each partition is windowed independently, and
values from the group's other partitions come from a small carry-over table. Only a partition's
first and last groups can cross its boundaries, so that table has at most two rows per shuffle
partition and is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DecimalType

from cuadre.functions.money import zero_if_null, add_money
from cuadre.operators.joins import join_null_safe
from cuadre.scratch import checkpoint
from cuadre.session import get_shuffle_partitions

# Groups with at least this many rows should be split across tasks.
HOT_KEY_MIN_ROWS = 20_000

_SLICE = "_slice"


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's range partition ID. The checkpoint fixes the sampled range boundaries."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))


def _join_partition_carry(
    partitioned: DataFrame, carry: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition by range partition ID for windowing, and join the carry-over table."""
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(partitioned.sparkSession), _SLICE
    )
    return join_null_safe(repartitioned, broadcast(carry), [_SLICE, *keys], "left")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums per group of ``keys``. Null keys form a group; with no keys, all rows are one group.

    ``running`` defines cumulative sums through the current row, sorted by ``order_by``, which must
    have no ties. ``overall`` defines sums over the whole group. The summed values must be non-null
    counts or monetary amounts. A running sum of 1 gives the row number.
    """
    if not keys:
        single_group = df.withColumn("_all", lit(0))
        return add_running_totals(
            single_group, ["_all"], order_by, running, overall
        ).drop("_all")
    overall = overall or {}
    measures = {**running, **overall}
    partitioned = _assign_range_partitions(df, keys, order_by)

    subtotals = partitioned.groupBy(_SLICE, *keys).agg(
        *(F.sum(value).alias(f"_sum_{name}") for name, value in measures.items())
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = subtotals.withColumns(
        {
            **{
                f"_sum_{name}": F.sum(f"_sum_{name}").over(preceding_partitions)
                for name in running
            },
            **{
                f"_sum_{name}": F.sum(f"_sum_{name}").over(all_partitions)
                for name in overall
            },
            "_slices": count("*").over(all_partitions),
        }
    ).filter("_slices > 1")

    local_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, value in running.items():
        local_sum = F.sum(value).over(running_frame)
        carry_sum = zero_if_null(f"_sum_{name}")
        is_money = isinstance(subtotals.schema[f"_sum_{name}"].dataType, DecimalType)
        totals[name] = (
            add_money(local_sum, carry_sum) if is_money else local_sum + carry_sum
        )
    for name, value in overall.items():
        totals[name] = coalesce(f"_sum_{name}", F.sum(value).over(full_frame))
    return (
        _join_partition_carry(partitioned, carry, keys)
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def add_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the prior row's non-key columns, null on a group's first row.

    Null keys form a group. ``order_by`` is ascending and must have no ties.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    current_row = struct(*order_by, *value_cols)
    partitioned = _assign_range_partitions(df, keys, order_by)

    # Other partitions only need a partition's first and last rows.
    keyed_row = struct(*keys, current_row.alias("_last"))
    boundaries = partitioned.groupBy(_SLICE).agg(
        array(F.min(keyed_row), F.max(keyed_row)).alias("ends")
    )
    last_rows = (
        boundaries.select(_SLICE, inline("ends"))
        .groupBy(_SLICE, *keys)
        .agg(F.max("_last").alias("_last"))
    )
    previous_partition_last = lag("_last").over(
        Window.partitionBy(*keys).orderBy(_SLICE)
    )
    carry = last_rows.withColumn("_last", previous_partition_last)

    local_previous = lag(current_row).over(
        Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    )
    previous = coalesce(local_previous, "_last").alias("previous")
    return _join_partition_carry(partitioned, carry, keys).select(*df.columns, previous)


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS) -> list:
    """Return non-null keys with at least ``min_rows`` rows, using a sketch to avoid a shuffle.

    Any key that the top-k sketch misses accounts for at most about 0.1% of the rows.
    """
    sketch = df.dropna(subset=key).selectExpr(f"approx_top_k({key}, 1000, 4000) AS top")
    top_keys = sketch.select(inline("top"))
    return [row.item for row in top_keys.filter(col("count") >= min_rows).collect()]


def add_adjacent_rows(
    df: DataFrame, key: str, order_by: Sequence[str], hot_keys: Sequence
) -> DataFrame:
    """Add each row's ``position``, the ``previous`` row and the ``following`` row's sort columns.

    Intended for data where nearly all groups are small. Those use a plain window, and only
    ``hot_keys`` incur the cost of range partitioning. The result doesn't depend on ``hot_keys``.
    """
    lag_specs = {
        "previous": (1, struct(*(name for name in df.columns if name != key))),
        "following": (-1, struct(*order_by)),
    }
    window = Window.partitionBy(key).orderBy(*order_by)
    is_hot_key = col(key).isin(hot_keys).eqNullSafe(True)
    regular_rows = df.filter(~is_hot_key).withColumns(
        {"position": row_number().over(window).cast("bigint")}
        | {
            name: lag(value, offset).over(window)
            for name, (offset, value) in lag_specs.items()
        }
    )
    if not hot_keys:
        return regular_rows

    hot_rows = numbered = add_running_totals(
        df.filter(is_hot_key), [key], order_by, {"position": lit(1)}
    )
    for name, (offset, value) in lag_specs.items():
        shifted = numbered.select(key, col("position") + offset, value).toDF(
            key, "position", name
        )
        hot_rows = hot_rows.join(shifted, [key, "position"], "left")
    return regular_rows.unionByName(hot_rows)
