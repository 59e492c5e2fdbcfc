"""Physical plan properties that the library relies on to scale."""

from __future__ import annotations

import re

import pytest

from cuadre.dataset import Dataset
from cuadre.models.balance import build_monthly_balance
from cuadre.quality import declared, profile
from cuadre.quality import queries as quality
from cuadre.reports import queries as reports
from cuadre.reports import results
from cuadre.session import session_settings
from cuadre.sources import partitioned
from tests.compare import get_physical_plan, get_file_mtimes

pytestmark = pytest.mark.usefixtures("spread_out")


def steps(df):
    """Return the operator names in the DataFrame's physical plan."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_balance_prunes_columns_and_shuffles_documents_once(spark, sample):
    balance_df = build_monthly_balance(Dataset(spark, sample).classified())
    bronze_read_schema = re.search(
        r"ReadSchema: struct<(.*cufe_cude.*)>", get_physical_plan(balance_df)
    )[1]
    assert len(bronze_read_schema.split(",")) == 8
    assert steps(balance_df).count("Exchange") == 2
    assert steps(balance_df).count("WindowGroupLimit") == 2
    assert "BroadcastHashJoin" in steps(balance_df)


def test_landing_checks_scan_each_table_once_and_share_one_shuffle(spark, sample):
    dataset = Dataset(spark, sample)
    operators = steps(
        declared.check_landing_batch(
            dataset.landing(), dataset.rules(), dataset.terms()
        )
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (3, 1)


def test_outlier_threshold_is_pushed_down_to_scan(spark, sample):
    outliers_df = profile.profile_outliers(Dataset(spark, sample).exports())
    assert "GreaterThan(total" in get_physical_plan(outliers_df)


def test_quality_report_uses_two_scans_and_no_global_sort(spark, sample):
    report_df = profile.quality_report(Dataset(spark, sample).exports())
    assert steps(report_df).count("Scan") == 2
    assert "Sort" not in steps(report_df)


def test_cube_aggregates_exploded_rows_before_shuffle(spark, sample):
    dataset = Dataset(spark, sample)
    operators = " ".join(
        steps(results.dashboard_cube(dataset.classified(), dataset.terms()))
    )
    assert re.search(r"Generate( Project)?( HashAggregate){3} Exchange", operators)


@pytest.mark.parametrize(
    "query",
    [
        quality.top_outliers,
        quality.reconcile_load,
        reports.balance_trend,
        reports.daily_category_series,
        reports.customer_status_by_month,
        reports.cohort_retention,
        reports.inactive_customers,
        reports.payroll_turnover,
        reports.counterparty_concentration,
    ],
)
def test_totals_and_calendars_avoid_cross_joins_and_global_windows(
    spark, sample, query
):
    plan = get_physical_plan(query(spark, sample))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_counterparty_statement_is_unchanged_after_shuffle_and_cache_loss(
    spark, sample
):
    statement_df = reports.counterparty_statement(spark, sample)
    expected_rows = sorted(statement_df.collect())

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(statement_df.collect()) == expected_rows


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id % 5, 0) AS mes"
    )
    monkeypatch.setattr(partitioned, "_SMALL_WRITE_BYTES", 0)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        partitioned.PartitionedFolder(
            spark, str(tmp_path), skewed_df.schema, ("mes",)
        ).overwrite(skewed_df)
    assert len(get_file_mtimes(tmp_path / "mes=0")) >= 4
