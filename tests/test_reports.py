"""Report and audit tests on small datasets, with hand-calculated results for boundary cases."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest

from cuadre.quality import queries as quality
from cuadre.reports import queries as reports
from tests.builders import make_document, load_time, with_pseudonyms, write_dataset

JAN, FEB, MAR, APR, MAY = (date(2026, month, 1) for month in range(1, 6))

_ids = count()


def make_unique_document(kind="sale", month=JAN, **columns):
    """Build a document with a unique ID."""
    return make_document(f"D{next(_ids)}", kind, month.isoformat(), **columns)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, rows):
        result_rows = query(spark, write_dataset(tmp_path, bronze_rows=rows)).collect()
        assert len(result_rows) == len(set(result_rows))
        return set(map(tuple, result_rows))

    return run_query


def test_vat_credit_carries_forward_across_year_end_and_empty_month(result):
    december = date(2025, 12, 1)
    rows = [
        make_unique_document("purchase", december, iva=50),
        make_unique_document("sale", FEB, iva=30),
        make_unique_document("sale credit", FEB, iva=10),
        make_unique_document("sale", MAR, iva=30),
        make_unique_document("sale", APR, iva=7),
        make_unique_document("sale", APR, iva=None, nit_emisor=None),
    ]
    assert result(reports.vat_credit_carryforward, rows) == {
        ("900", december, 0, 50, 0, 0, 50),
        ("900", FEB, 20, 0, 50, 0, 30),
        ("900", MAR, 30, 0, 30, 0, 0),
        ("900", APR, 7, 0, 0, 7, 0),
        (None, APR, 0, 0, 0, 0, 0),
    }


def test_vat_rates_round_half_up_and_are_null_when_out_of_range(result):
    amounts = [(237, 37), (200, 100), (2001, 1001), (999, -1), (5, 5), (10, None)]
    rows = [
        *(make_unique_document(total=total, iva=iva) for total, iva in amounts),
        make_unique_document("sale credit"),
    ]
    assert result(reports.vat_rate_breakdown, rows) == {
        (JAN, "venta", 19, 2, 100, 18),
        (JAN, "venta", 100, 1, 100, 100),
        (JAN, "venta", None, 4, 2000, 1005),
    }


def test_annual_taxes_ignore_nulls_per_column(result):
    rows = [
        make_unique_document(inc=None, ic=2, ica=3, rete_iva=None, rete_renta=4),
        make_unique_document("sale credit", iva=None, inc_bolsas=1, rete_ica=6),
        make_unique_document(month=date(2025, 6, 1), name="Rare"),
        make_unique_document(nit=None),
    ]
    assert result(reports.annual_counterparty_taxes, rows) == {
        (2026, "900", "venta", "801", "Alfa SAS", 2, 100, 19, 4, 0, 4, -6),
        (2025, "900", "venta", "801", "Alfa SAS", 1, 100, 19, 0, 0, 0, 0),
        (2026, "900", "venta", None, None, 1, 100, 19, 0, 0, 0, 0),
    }


def test_sales_bridge_classifies_by_document_presence_and_requires_both_years(result):
    rows = [
        *(
            make_unique_document(month=date(2025, 1, 1), nit=nit)
            for nit in ("lost", "grown", "shrunk", None)
        ),
        *(make_unique_document(nit=nit) for nit in ("grown", "grown", "shrunk", None)),
        make_unique_document("sale credit", nit="shrunk"),
        make_unique_document("sale credit", nit="gained"),
        make_unique_document(month=FEB),
    ]
    assert result(reports.sales_bridge, rows) == {
        (JAN, "lost", 1, 100, 0, -100),
        (JAN, "grown", 1, 100, 200, 100),
        (JAN, "shrunk", 1, 100, 0, -100),
        (JAN, "flat", 1, 100, 100, 0),
        (JAN, "gained", 1, 0, -100, -100),
    }


def test_restatements_retract_moved_document_and_skip_unchanged_loads(result):
    day_by_load = {1: "2026-01-05", 2: "2026-01-06", 3: "2026-02-01"}
    rows = [
        make_document("A", day=day, load=load) for load, day in day_by_load.items()
    ] * 2
    first_load_time, third_load_time = (load_time(load).isoformat() for load in (1, 3))
    assert result(reports.balance_restatements, rows) == {
        (JAN, first_load_time, 1, 100, 100),
        (JAN, third_load_time, 2, 0, -100),
        (FEB, third_load_time, 1, 100, 100),
    }


def test_customer_churns_in_third_month_without_purchases(result):
    rows = [
        *(make_unique_document(month=month, nit="back") for month in (JAN, MAY)),
        *(
            make_unique_document(month=month, nit="just in time")
            for month in (JAN, APR)
        ),
        make_unique_document("sale credit", APR, nit="back"),
        make_unique_document("event", date(2026, 6, 1)),
    ]
    assert result(reports.customer_status_by_month, rows) == {
        (JAN, 2, 2, 0, 2, 0, 0),
        (FEB, 0, 2, 0, 0, 0, 0),
        (MAR, 0, 2, 0, 0, 0, 0),
        (APR, 1, 1, 1, 0, 0, 1),
        (MAY, 1, 2, 0, 0, 1, 0),
        (date(2026, 6, 1), 0, 2, 0, 0, 0, 0),
    }


def test_payroll_turnover_skips_months_without_payroll(result):
    payments = [(JAN, "a", 10), (JAN, "a", 5), (JAN, "b", None), (JAN, None, 99)]
    payments += [(MAR, "a", 20), (MAY, "b", 30), (MAY, "c", 50)]
    rows = [
        with_pseudonyms(make_unique_document("payslip", month, nit=nit, total=pay))
        for month, nit, pay in payments
    ]
    assert result(reports.payroll_turnover, rows) == {
        (JAN, 2, 2, 0, 0, 7.5),
        (MAR, 1, 0, 0, 1, 20),
        (MAY, 2, 1, 1, 1, 40),
    }


def test_layer_reconciliation_assigns_one_outcome_per_bronze_row(result):
    rows = [
        *[make_document("A", total=10)] * 3,
        make_document("A", day="2026-02-01", total=None, load=2),
        *(
            make_unique_document(kind)
            for kind in ("payslip", "event", "unknown", "sale credit")
        ),
    ]
    assert result(quality.reconcile_layers, rows) == {
        (JAN, "repeat", 2, 0, 20),
        (JAN, "superseded", 1, 0, 10),
        (FEB, "commercial", 1, 1, 0),
        *(
            (JAN, outcome, 1, 0, 119)
            for outcome in ("payroll", "event", "unclassified", "commercial")
        ),
    }


def test_folio_gaps_are_detected_within_each_series(result):
    rows = [
        *(
            make_unique_document(folio=folio)
            for folio in ("1", "002", "2", "5", "3 ", "٤", "9" * 19)
        ),
        make_unique_document(month=MAR, folio="7"),
        *(make_unique_document(folio=folio, prefijo="B") for folio in ("3", "9" * 18)),
        *(make_unique_document("purchase", folio=folio) for folio in ("1", "9")),
    ]
    series = ("900", "Factura electrónica")
    assert result(quality.folio_gaps, rows) == {
        (*series, None, 3, 4, 2),
        (*series, None, 6, 6, 1),
        (*series, "B", 4, 10**18 - 2, 10**18 - 5),
    }


def test_leak_audit_matches_exact_ids_across_all_bronze_rows(result):
    rows = [
        with_pseudonyms(make_unique_document("contractor", nit="77")),
        *[make_unique_document("purchase", nit="77")] * 2,
        make_unique_document("purchase", nit="77 "),
        make_unique_document(nit="77", tipo_de_documento=None),
    ]
    assert result(quality.person_leak_audit, rows) == {
        ("Factura electrónica", "Recibido", "nit_emisor", 2, 1, 1),
        (None, "Emitido", "nit_receptor", 1, 1, 1),
    }


def test_cube_includes_band_boundaries_and_counts_distinct_counterparties(result):
    rows = [
        make_unique_document(total=500_000, iva=0, forma_de_pago="1"),
        make_unique_document(total=10_000_000, iva=0, forma_de_pago="1"),
        make_unique_document("purchase", forma_de_pago="01"),
    ]
    cube = result(reports.dashboard_cube, rows)
    band = "2. De 500 mil a 10 millones"
    assert len(cube) == 2 * (1 + 7 * 2)
    assert cube >= {
        (None, None, None, None, 3, 1, 10_500_000, 100, 0, 0, 19),
        (JAN, "venta", "Contado", band, 2, 1, 10_500_000, 0, 0, 0, 0),
        (None, None, "Sin dato", None, 1, 1, 0, 100, 0, 0, 19),
    }


def test_company_balance_attributes_documents_to_issuer_or_receiver(result):
    rows = [
        make_unique_document(),
        make_unique_document("payslip", total=30),
        make_unique_document("purchase", nit_receptor=None),
        make_unique_document("event"),
    ]
    assert result(reports.company_monthly_balance, rows) == {
        ("900", JAN, 100, 0, 0, 30, 30, 70),
        (None, JAN, 0, 100, 0, 0, 100, -100),
    }


def test_mistyped_tax_ids_map_to_normalized_form(result):
    tax_ids = ("8011", "8011", "8.011-3", "008011 ", "55-1", "A-1", None)
    assert result(
        reports.mistyped_tax_ids, [make_unique_document(nit=nit) for nit in tax_ids]
    ) == {
        ("8.011-3", "8011", 1, JAN, 2),
        ("008011 ", "8011", 1, JAN, 2),
        ("55-1", "55", 1, JAN, 0),
    }
