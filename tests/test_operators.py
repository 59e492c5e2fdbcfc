"""Tests for the generic operators on skewed data, against window and brute-force references."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, row_number, struct, when

from cuadre.functions.money import MONEY_SQL_TYPE
from cuadre.operators.asof import next_event_within
from cuadre.operators.changes import apply_changes, compare_by_key
from cuadre.operators.components import connected_components
from cuadre.operators.joins import (
    broadcast_if_few,
    broadcast_if_small,
    join_skewed_groups,
    salted_join,
    add_row_id,
)
from cuadre.operators.latest import dedupe_latest
from cuadre.operators.ordered import (
    find_hot_keys,
    add_running_totals,
    add_adjacent_rows,
    add_previous_row,
)
from cuadre.operators.quantiles import compute_exact_quantiles
from cuadre.operators.similarity import find_similar_keys
from tests.builders import table
from tests.compare import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")

ROW_COUNT = 4_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about 50% of rows share a hot key and 20% have a null key."""
    rng = random.Random(1)
    keys = rng.choices(
        ["hot", None, *map(str, range(300))], [500, 200] + [1] * 300, k=ROW_COUNT
    )
    rows = [
        (key, i, Decimal(rng.randrange(-500, 500)) / 7) for i, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return table(
        spark,
        f"key string, id int, amount {MONEY_SQL_TYPE}",
        [(k, i, round(a, 9)) for k, i, a in rows],
    )


def largest_partition_share(df):
    return max(df.rdd.glom().map(len).collect()) / ROW_COUNT


def test_dedupe_latest_ranks_nulls_lowest_and_reduces_before_shuffle(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, None),
        ("a", 2, 1),
        ("a", None, 99),
        (None, 1, 1),
        (None, 2, 1),
    ]
    latest_df = dedupe_latest(
        table(spark, "key string, x int, y int", rows * 3), "key", ["x", "y"]
    )
    assert set(map(tuple, latest_df.collect())) == {("a", 2, 1), (None, 2, 1)}
    assert "Partial" in get_physical_plan(latest_df)


def test_running_totals_match_window_and_split_hot_key(skewed):
    result = add_running_totals(
        skewed,
        ["key"],
        [desc("amount"), "id"],
        running={"place": lit(1), "so_far": col("amount")},
        overall={"in_all": col("amount")},
    )
    window = Window.partitionBy("key")
    ordered_window = window.orderBy(desc("amount"), "id")
    expected = skewed.withColumns(
        {
            "place": row_number().over(ordered_window),
            "so_far": F.sum("amount").over(ordered_window),
            "in_all": F.sum("amount").over(window),
        }
    )
    assert_same_rows(result, expected)
    assert largest_partition_share(result) < 0.25 < largest_partition_share(expected)


def test_add_previous_row_matches_lag_and_splits_hot_key(skewed):
    result = add_previous_row(skewed, ["key"], ["id"])
    lag = F.lag(struct("id", "amount")).over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(result, skewed.withColumn("previous", lag))
    assert largest_partition_share(result) < 0.25


def test_add_adjacent_rows_matches_window_with_and_without_hot_key_splitting(skewed):
    hot_keys = find_hot_keys(skewed, "key", min_rows=100)
    assert hot_keys == ["hot"]
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.withColumns(
        {
            "position": row_number().over(window),
            "previous": F.lag(struct("id", "amount")).over(window),
            "following": lead(struct("id")).over(window),
        }
    )
    assert_same_rows(add_adjacent_rows(skewed, "key", ["id"], []), expected)
    split_df = add_adjacent_rows(skewed, "key", ["id"], hot_keys)
    assert_same_rows(split_df, expected)
    assert largest_partition_share(split_df.filter("key = 'hot'")) < 0.15


def test_exact_quantiles_interpolate_like_numpy(skewed):
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p95": 0.95, "high": 1.0}
    value_col = when(col("id") % 9 > 0, col("amount").cast("double"))
    groups = {}
    for key, value in skewed.select("key", value_col).collect():
        if value is not None:
            groups.setdefault(key, []).append(value)
    result = compute_exact_quantiles(
        skewed, ["key"], value_col, probabilities
    ).collect()
    assert {row.key: row.n for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for key, _, *quantiles in result:
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def test_exact_quantiles_are_null_for_empty_input(skewed):
    result = compute_exact_quantiles(
        skewed.filter("id < 0"), [], col("id"), {"median": 0.5}
    )
    assert [tuple(row) for row in result.collect()] == [(0, None)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_splits_hot_key(skewed, how):
    lookup_df = (
        skewed.filter("key IS NULL OR key <> '7'")
        .groupBy("key")
        .agg(F.min("id").alias("first"))
    )
    result = salted_join(skewed, lookup_df, ["key"], "id", how, rows_per_salt=50)
    assert_same_rows(result, skewed.join(lookup_df, "key", how))
    assert largest_partition_share(result) < 0.3


def test_broadcast_falls_back_to_shuffle_join_above_threshold(spark):
    left_df = spark.range(1_000)
    right_df = spark.range(100)
    for hinted_df, expected in [
        (broadcast_if_small(right_df), True),
        (broadcast_if_small(right_df, max_bytes=10), False),
        (broadcast_if_few(right_df), True),
        (broadcast_if_few(right_df, max_rows=99), False),
    ]:
        assert (
            "BroadcastHashJoin" in get_physical_plan(left_df.join(hinted_df, "id"))
        ) == expected


def test_next_event_within_matches_brute_force(spark):
    rng, limit = random.Random(2), timedelta(hours=3)
    start = datetime(1969, 12, 30, tzinfo=timezone.utc)

    def make_events(count):
        keys = rng.choices(["hot", "hot", "cold", None], k=count)
        return [(key, start + timedelta(hours=rng.randrange(150))) for key in keys]

    probes, events = make_events(300), make_events(60)
    expected = [
        (
            key,
            ts,
            min(
                (t for k, t in events if key and k == key and ts <= t <= ts + limit),
                default=None,
            ),
        )
        for key, ts in probes
    ]
    schema = "key string, at timestamp"
    result = next_event_within(
        table(spark, schema, probes),
        table(spark, schema, events),
        ["key"],
        "at",
        limit,
        "answer",
    )
    assert_same_rows(result, table(spark, f"{schema}, answer timestamp", expected))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = [f"n{i:04}" for i in range(1_000)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:900]
    ring = nodes[900:905]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    result = connected_components(
        table(spark, "a string, b string", [*edges, ("alone", "alone")])
    )
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_connected_components_converges_on_chain_requiring_many_iterations(spark):
    edges_df = spark.range(5_000).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(edges_df).groupBy("root").count().collect() == [
        (0, 5_000)
    ]


def test_find_similar_keys_matches_brute_force_with_tiled_buckets(spark):
    rng = random.Random(4)
    stems = [
        "".join(rng.choices("abcdefghij", k=rng.randrange(3, 40))) for _ in range(60)
    ]
    keys = {stem + suffix for stem in stems for suffix in ("", "s", "sas", "ltda")}
    keys |= {f"distribuidoranacionaldealimentos{i}" for i in range(40)} | {
        "aaa",
        "aaaaaa",
    }
    keys |= {f"clientedemostrador{rng.randrange(10**5):05}" for _ in range(400)}
    trigrams = {key: {key[i : i + 3] for i in range(len(key) - 2)} for key in keys}
    scores = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(keys), 2)
    )
    result = find_similar_keys(
        table(spark, "key string", [(key,) for key in keys]), 0.8, tile_size=8
    )
    assert sorted(map(tuple, result.collect())) == [
        pair for pair in scores if pair[2] >= 0.8
    ]


def test_apply_changes_reproduces_target_and_is_idempotent(spark):
    schema = "id int, value string"
    before = table(spark, schema, [(1, None), (2, "a"), (3, None), (4, "same")])
    after = table(spark, schema, [(1, None), (2, None), (4, "same"), (5, None)])
    diff_df = compare_by_key(before, after, "id", ["value"]).dropna(subset="change")
    assert dict(diff_df.select("id", "change").collect()) == {
        2: "update",
        3: "delete",
        5: "insert",
    }
    assert_same_rows(
        apply_changes(apply_changes(before, diff_df, "id"), diff_df, "id"), after
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_salted_and_broadcast_group_joins_return_same_rows(
    spark, spread_out, max_broadcast_rows
):
    df = spark.range(45_000).selectExpr("if(id % 3 = 0, id % 2, NULL) AS key")
    groups_df = table(
        spark, "key bigint, name string", [(None, "hot"), (0, "zero"), (7, "unused")]
    )
    joined_df = join_skewed_groups(df, groups_df, ["key"], df, max_broadcast_rows)
    assert set(joined_df.groupBy(*joined_df.columns).count().collect()) == {
        (None, "hot", 30_000),
        (0, "zero", 7_500),
        (1, None, 7_500),
    }


def test_row_ids_are_unique_for_duplicates_and_independent_of_row_order(spark):
    def collect_by_row_id(values):
        df = table(spark, "value int", [(value,) for value in values]).coalesce(1)
        indexed_df = add_row_id(
            df.selectExpr("value", "map('of', value) AS extra"), "serial"
        )
        return dict(
            indexed_df.repartition("serial").select("serial", "value").collect()
        )

    values = [7, None, 3, 7, 7, 1, None]
    assert len(collect_by_row_id(values)) == len(values)
    assert collect_by_row_id(values) == collect_by_row_id(values[::-1])
