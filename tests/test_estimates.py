"""Test that approximate aggregates stay within their error bounds of the exact values."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from cuadre import schemas
from cuadre.estimates import counts, quantiles, queries
from tests.builders import classified, make_document, make_df, table
from tests.compare import get_reference_rows


def assert_near_rank(estimate, values, quantile, tolerance):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + tolerance) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - tolerance) * len(values) - 1
    )


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_outlier_fence_stays_within_error_bound(spark, any_dataset):
    rows = [
        row
        for row in get_reference_rows("dated_exports", any_dataset)
        if row.total is not None
    ]
    totals = [
        row.total for row in rows if row.tipo_de_documento == "Factura electrónica"
    ]
    invoice_count, q1, q3, fence, outlier_count = queries.approx_outlier_fence(
        spark, any_dataset
    ).first()
    assert_near_rank(q1, totals, 0.25, 0.001)
    assert_near_rank(q3, totals, 0.75, 0.001)
    assert (invoice_count, fence) == (len(totals), q3 + 3 * (q3 - q1))
    assert outlier_count == sum(row.total > fence for row in rows)


def test_outlier_fence_when_many_sketches_are_merged(spark):
    row_count = 1_000_000
    df = spark.range(row_count, numPartitions=64).selectExpr(
        "'Factura electrónica' AS tipo_de_documento",
        f"double(id * 7919 % {row_count}) AS total",
    )
    actual = quantiles.approx_outlier_fence(df).first()
    assert (actual.q1, actual.q3) == pytest.approx(
        (0.25 * row_count, 0.75 * row_count), abs=0.001 * row_count
    )


def test_outlier_fence_is_null_without_invoices(spark):
    result_df = quantiles.approx_outlier_fence(
        make_df(spark, [make_document("A", "payslip")])
    )
    assert result_df.collect() == [(0, None, None, None, 0)]


def test_sketches_count_distinct_counterparties_over_month_range(spark):
    month_nit_pairs = [(1, "a"), (2, "a"), (2, ""), (3, "a"), (3, "b"), (4, "c")]
    rows = [
        make_document(str(i), day=f"2026-0{m}-01", nit=nit)
        for i, (m, nit) in enumerate(month_nit_pairs)
    ]
    sketches_df = counts.counterparty_sketches(classified(spark, rows))
    result_df = counts.active_counterparties_between(
        sketches_df, date(2026, 2, 1), date(2026, 3, 1)
    )
    assert result_df.collect() == [("venta", 3)]


def test_heavy_hitters_stay_within_error_bound(spark, any_dataset):
    rows = get_reference_rows("type_documents", any_dataset)
    exact_counts = Counter(
        row.nit_receptor if row.grupo == "Emitido" else row.nit_emisor for row in rows
    )
    del exact_counts[None]
    row_count = exact_counts.total()
    actual = queries.approx_heavy_counterparties(spark, any_dataset).collect()
    assert {row.nit_tercero for row in actual} >= {
        n for n, c in exact_counts.items() if c >= 0.005 * row_count
    }
    for nit, estimate, share, n in actual:
        assert exact_counts[nit] >= 0.004 * row_count
        assert estimate == pytest.approx(exact_counts[nit], abs=0.001 * row_count)
        assert (share, n) == (estimate / row_count, row_count)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    nit_expr = "if(id % 1000 < 5, 'heavy', if(id % 10000 >= 9961, 'light', string(id)))"
    df = spark.range(1_000_000, numPartitions=16).selectExpr(
        "'Recibido' AS grupo", f"{nit_expr} AS nit_emisor", "'us' AS nit_receptor"
    )
    (actual,) = counts.approx_heavy_counterparties(df).collect()
    assert actual[:2] == ("heavy", pytest.approx(5_000, abs=1_000))


def test_column_cardinality_stays_within_error_bound(spark, any_dataset):
    exports = pq.read_table(f"{any_dataset}/export_rows.parquet")
    actual = queries.approx_column_cardinality(spark, any_dataset).collect()
    assert tuple(row.column_name for row in actual) == schemas.EXPORT_COLUMNS
    for name, non_null_count, estimate in actual:
        values = exports[name].drop_null().to_pylist()
        assert (non_null_count, estimate) == (
            len(values),
            approx_count(len(set(values))),
        )
        assert bool(values) <= estimate <= non_null_count


def test_cardinality_counts_empty_string_and_normalizes_signed_zero(spark):
    df = table(
        spark,
        "text string, amount double, void string",
        [("", 0.0, None), (None, -0.0, None)],
    )
    result_df = counts.approx_column_cardinality(df)
    assert result_df.collect() == [("text", 1, 1), ("amount", 2, 1), ("void", 0, 0)]
