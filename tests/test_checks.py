"""Test data quality checks, profiling and reconciliation on inputs with known defects."""

from __future__ import annotations

import pytest

from cuadre import schemas
from cuadre.quality import checks, declared, profile, reconcile
from cuadre.quality.checks import Check
from cuadre.sources import lookups
from tests.builders import make_document, make_df, table


@pytest.fixture
def rows(spark):
    values = [("it's", 1), ("it's", 2), ("b", 2), (None, None), (None, 7)]
    return table(spark, "`the code` string, sign int", values)


def test_each_check_type_returns_violations(spark, rows):
    parent_df = table(spark, "id string", [("b",), ("b",), ("unused",), (None,)])
    assert checks.check_unique(rows, "the code").collect() == [("it's", 2)]
    assert checks.check_not_null(rows, "sign").collect() == [(None, None)]
    assert checks.check_accepted_values(rows, "the code", ["it's"]).collect() == [
        ("b", 1)
    ]
    invalid_signs_df = checks.check_accepted_values(rows, "sign", [-1, 1])
    assert dict(invalid_signs_df.collect()) == {"2": 2, "7": 1}
    assert checks.check_relationship(rows, "the code", parent_df, "id").collect() == [
        ("it's", 2)
    ]


def test_suite_runs_all_checks_when_one_errors(rows):
    suite = declared.parse_checks(
        """[{"table": "rows", "column": "sign", "kind": "accepted_values", "values": [1]},
            {"table": "rows", "column": "the code", "kind": "not_null"},
            {"table": "rows", "column": "sign", "kind": "relationships",
             "parent": ["rows", "sign"]},
            {"table": "rows", "column": "absent", "kind": "unique"}]"""
    )
    result_df = checks.run_check_suite({"rows": rows}, suite).select(
        "check_name", "failures", "passed"
    )
    assert set(result_df.collect()) == {
        ("accepted_values", 2, False),
        ("not_null", 2, False),
        ("relationships", 0, True),
        ("unique", None, False),
    }


@pytest.mark.parametrize(
    "kind", ["positive", checks.ACCEPTED_VALUES, checks.RELATIONSHIPS]
)
def test_rejects_invalid_check_definition(kind):
    with pytest.raises(ValueError):
        Check("rows", "sign", kind)


@pytest.mark.parametrize(
    ("stored_totals", "passed"),
    [
        ([100.01, None], True),
        ([99.99, 0], True),
        ([100.02, None], False),
        ([100], False),
    ],
)
def test_reconciliation_tolerates_one_cent_but_requires_equal_row_counts(
    spark, stored_totals, passed
):
    landing_df = make_df(
        spark,
        [make_document("A", total=100), make_document("B", total=None)],
        schemas.LANDING,
    )
    bronze_df = make_df(
        spark, [make_document("A", total=total) for total in stored_totals]
    )
    result_df = reconcile.reconcile_load(landing_df, bronze_df).select(
        "scope", "passed"
    )
    assert dict(result_df.collect()) == {"2026-01": passed, "all": passed}


def test_reconciliation_passes_when_both_inputs_are_empty(spark):
    result_df = reconcile.reconcile_load(
        make_df(spark, [], schemas.LANDING), make_df(spark, [])
    )
    assert result_df.collect() == [("all", 0, 0, 0, 0, 0, True)]


def test_outlier_fence_is_computed_from_invoices_and_applied_to_all_types(spark):
    invoices = [make_document("A", total=total) for total in (1, 2, 3, 10, None)]
    payslips = [make_document("B", "payslip", total=total) for total in (13.75, 13.76)]
    assert profile.profile_outliers(make_df(spark, invoices + payslips)).collect() == [
        (13.75, 1)
    ]


def test_builds_quality_report_for_empty_export(spark):
    assert set(
        profile.quality_report(make_df(spark, [], schemas.EXPORT_ROWS)).collect()
    ) == {
        ("rows", "", 0, None),
        ("columns", "", 32, None),
        ("duplicates", "cufe_cude", 0, None),
        ("duplicates", "prefijo_folio", 0, None),
        ("bad_dates", "", 0, None),
        ("outliers", "", 0, None),
        ("zero_totals", "", 0, None),
    }
