"""Test that warehouse builds shuffle full document rows only when necessary."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from cuadre.models import silver
from cuadre.operators.joins import grouped_join
from cuadre.plans import load, warehouse
from cuadre.session import estimate_size_bytes, session_settings
from cuadre.sources import partitioned
from cuadre.sources.lookups import RULES
from tests.builders import make_document, make_df
from tests.compare import assert_same_rows
from tests.costs import make_long_id, measured

pytestmark = pytest.mark.usefixtures("spread_out")

HISTORY = [
    *(
        make_document(make_long_id(n), day=f"2026-0{n % 3 + 1}-05", nit=str(n % 50))
        for n in range(6000)
    ),
    *(make_document(make_long_id(n), day="2026-04-05", load=2) for n in range(100)),
    *(make_document(None, load=load_number, nit=None) for load_number in (1, 2, 2)),
    make_document(make_long_id(0), load=0, total=1e35),
]
ID_BYTES = 6000 * len(make_long_id(0))


@pytest.fixture(scope="module")
def target(spark):
    scratch_warehouse = warehouse.Warehouse.in_scratch(spark)
    load.write_bronze_months(make_df(spark, HISTORY), scratch_warehouse.bronze_table)
    warehouse.publish_layers(scratch_warehouse)
    return scratch_warehouse


def test_silver_view_shuffles_only_documents_with_multiple_versions(spark, target):
    expected = silver.build_silver_documents(make_df(spark, HISTORY)).toArrow()
    with measured(spark) as metrics:
        assert_same_rows(target.table(silver.DOCUMENTS), expected)
    assert 0 < metrics["shuffled"] < ID_BYTES / 2


def test_silver_view_filter_does_not_evaluate_superseded_amounts(target):
    assert target.table(silver.DOCUMENTS).filter("total > 0").count() == 6001


def test_only_rows_clustered_by_partition_skip_shuffle(spark, monkeypatch):
    monkeypatch.setattr(partitioned, "_SMALL_WRITE_BYTES", 0)
    df = spark.range(2000, numPartitions=20)
    assert partitioned.is_clustered_by_partition(df, expr("id DIV 150"))
    assert not partitioned.is_clustered_by_partition(df, expr("id % 14"))
    assert not partitioned.is_clustered_by_partition(df.filter("id < 0"), col("id"))


def test_copying_month_partitions_does_not_shuffle_rows(spark, target, monkeypatch):
    monkeypatch.setattr(partitioned, "_SMALL_WRITE_BYTES", 0)
    bronze_df = spark.table(target.bronze_table)
    with measured(spark) as metrics:
        copied_df = load.write_bronze_months(bronze_df, f"{target.bronze_table}_copy")
    assert metrics["shuffled"] < ID_BYTES / 10
    assert_same_rows(copied_df, bronze_df)


def test_gold_rebuild_shuffles_each_document_once(spark, target, monkeypatch):
    monkeypatch.setattr(partitioned, "_SMALL_WRITE_BYTES", 0)
    with measured(spark) as baseline_metrics:
        target.table("rpt_documentos").repartition("periodo").toArrow()
    # Simulate a large dataset: the rules fit the broadcast threshold but the counterparties do not.
    broadcast_threshold = estimate_size_bytes(
        target.store(RULES, target.table(RULES).coalesce(1))
    )
    assert estimate_size_bytes(target.table("dim_tercero")) > broadcast_threshold
    settings = {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    with session_settings(spark, settings), measured(spark) as metrics:
        warehouse.rebuild_gold(target)
    assert ID_BYTES < metrics["shuffled"] < 2 * baseline_metrics["shuffled"]


def test_grouped_join_splits_skewed_key_and_assigns_one_group_per_task(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 1, nullif(id % 37, 0)) AS key",
        "nullif(id % 3, 0) AS month",
    )
    lookup_df = spark.range(32).selectExpr("nullif(id % 30, 0) AS key", "id AS value")
    joined_df = grouped_join(
        skewed_df, lookup_df, ["key"], "id", col("month"), rows_per_slice=250
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))

    with_task_df = joined_df.withColumn("task", spark_partition_id())
    task_sizes = (
        with_task_df.groupBy("task", "month")
        .agg(count("value").alias("size"))
        .collect()
    )
    assert sorted(row.task for row in task_sizes) == list(range(12))
    assert max(row.size for row in task_sizes) < 500
    assert grouped_join(
        skewed_df.limit(0), lookup_df, ["key"], "id", col("month")
    ).isEmpty()
