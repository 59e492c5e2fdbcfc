"""Tests for the silver and gold models against hand-calculated results for a dozen documents."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from cuadre import schemas
from cuadre.models import (
    balance,
    calendar,
    counterparties,
    facts,
    report,
    silver,
    staging,
)
from cuadre.quality.deliveries import validate_headers
from cuadre.sources.lookups import default_lookups
from tests.builders import classified, make_document, make_df, pseudonymize, table
from tests.compare import assert_same_rows
from tests.golden import GOLDEN_ROWS


def collect_by_key(key, df, *columns):
    return {row[key]: tuple(row[name] for name in columns) for row in df.collect()}


def wide_report(spark, rows):
    documents_df = classified(spark, rows)
    lookups = default_lookups(spark)
    counterparties_df = counterparties.build_counterparty_dimension(documents_df)
    return report.build_document_report(
        facts.build_document_fact(documents_df),
        lookups.labels,
        counterparties_df,
        lookups.terms,
    )


def test_monthly_balance(spark):
    documents_df = classified(spark, GOLDEN_ROWS)
    result = balance.build_monthly_balance(documents_df)
    assert collect_by_key("nombre_mes", result, *balance.AMOUNT_COLUMNS) == {
        "enero": (500_000, 150_000, 0, 1_000_000, 1_150_000, -650_000),
        "febrero": (Decimal("399999.99"), 0, 300_000, 0, 300_000, Decimal("99999.99")),
        "marzo": (Decimal("20000000.01"), 0, 0, 0, 0, Decimal("20000000.01")),
        "mayo": (0, 0, 0, 1_200_000, 1_200_000, -1_200_000),
    }
    fact_dfs = facts.build_document_fact(documents_df), facts.build_monthly_payroll(
        documents_df
    )
    assert_same_rows(balance.build_balance_from_facts(*fact_dfs), result)


def test_payroll_counts_distinct_employees_and_preserves_null_totals(spark):
    null_total_row = make_document("P1", "payslip", "2026-06-30", total=None)
    result = facts.build_monthly_payroll(
        classified(spark, [*GOLDEN_ROWS, null_total_row])
    )
    assert collect_by_key(
        "periodo", result, "documentos", "empleados", "total_nomina"
    ) == {
        date(2026, 1, 1): (1, 1, 1_000_000),
        date(2026, 5, 1): (2, 1, 1_200_000),
        date(2026, 6, 1): (1, 1, None),
    }


def test_counterparty_dimension(spark):
    result = counterparties.build_counterparty_dimension(classified(spark, GOLDEN_ROWS))
    january, february, march = (date(2026, month, 1) for month in (1, 2, 3))
    customer_nulls = (None,) * 5
    assert collect_by_key("nit", result, *result.columns[1:]) == {
        "801": ("Alfa SAS", 2, True, True, False, january, february, 2, 3, "Inactivo"),
        "802": ("BETA", 2, True, False, False, march, march, 1, 2, "Activo"),
        "803": ("Gamma", 1, False, True, False, *customer_nulls),
        pseudonymize("2001"): (
            pseudonymize("Peña"),
            1,
            False,
            False,
            True,
            *customer_nulls,
        ),
    }


def test_null_name_counts_as_variant_and_wins_tiebreak(spark):
    rows = [
        make_document("A", name="Alfa"),
        make_document("B", name=None),
        make_document("C", nit=None),
    ]
    result = counterparties.build_counterparty_dimension(classified(spark, rows))
    assert collect_by_key("nit", result, "nombre", "variantes_nombre") == {
        "801": (None, 2)
    }


def test_document_report_labels(spark):
    edge_cases = [
        make_document("X1", "sale credit", nit="new"),
        make_document("X2", nit=None, iva=None),
    ]
    columns = ("rango_factura", "tipo_cliente_mes", "estado_cliente", "forma_pago")
    assert collect_by_key(
        "cufe_cude", wide_report(spark, GOLDEN_ROWS + edge_cases), *columns
    ) == {
        "E01": ("2. De 500 mil a 10 millones", "Nuevo", "Inactivo", "Contado"),
        "E02": ("1. Menos de 500 mil", "Recurrente", "Inactivo", "Crédito"),
        "E03": ("No aplica", "Recurrente", "Inactivo", "Contado"),
        "E04": ("2. De 500 mil a 10 millones", "Nuevo", "Activo", "Sin dato"),
        "E05": ("3. Más de 10 millones", "Nuevo", "Activo", "Sin dato"),
        "E06": ("No aplica", "No aplica", "No aplica", "Crédito"),
        "E07": ("No aplica", "No aplica", "No aplica", "Contado"),
        "E08": ("No aplica", "No aplica", "No aplica", "Contado"),
        "X1": ("No aplica", "Recurrente", None, "Sin dato"),
        "X2": ("3. Más de 10 millones", "Recurrente", None, "Sin dato"),
    }


def test_calendar_range_ignores_superseded_versions(spark):
    days = (
        calendar.build_calendar_dimension(classified(spark, GOLDEN_ROWS))
        .orderBy("fecha")
        .collect()
    )
    assert len(days) == 365
    assert tuple(days[2]) == (
        date(2026, 1, 3),
        2026,
        1,
        1,
        "2026-01",
        date(2026, 1, 1),
        "enero",
        "sábado",
        True,
    )
    assert calendar.build_calendar_dimension(classified(spark, [])).isEmpty()


def test_document_versions_in_same_file_are_ordered_by_content(spark):
    rows = [
        make_document(cufe, day=day, total=total)
        for cufe in ("A", None)
        for day, total in [
            ("2026-01-31", 9.0),
            ("2026-02-01", 2.0),
            ("2026-02-01", None),
        ]
    ]
    assert collect_by_key("cufe_cude", classified(spark, rows), "total") == {
        "A": (2,),
        None: (2,),
    }


def test_silver_raises_on_invalid_issue_date(spark):
    with pytest.raises(SparkRuntimeException, match="Invalid issue date: 31-02-2026"):
        classified(spark, [make_document("A", fecha_emision="31-02-2026")]).collect()


def test_parses_reception_times_with_custom_format(spark):
    df = make_df(
        spark,
        [make_document("A", fecha_recepcion=t) for t in ("31-01-2026 08:00:00", "?")],
    )
    typed_df = silver.type_documents(df, reception_formats=["dd-MM-yyyy HH:mm:ss"])
    timestamps = typed_df.toArrow()["fecha_recepcion"].to_pylist()
    assert timestamps == [datetime(2026, 1, 31, 8, tzinfo=timezone.utc), None]


def test_header_validation_ignores_order_but_requires_exact_names(spark):
    headers = list(reversed(schemas.EXPORT_HEADERS))
    wrong_case = [header.replace("Total", "total") for header in headers]
    result = validate_headers(
        table(spark, "headers array<string>", [(headers,), (wrong_case,)])
    )
    assert result.drop("headers").collect() == [([], []), (["Total"], ["total"])]


def test_batches_are_unioned_by_name_with_amounts_cast_to_double(spark):
    bigint_df = table(spark, "total bigint, folio string", [(5, "007"), (5, "007")])
    double_df = table(spark, "folio string, total double", [("8", 0.5)])
    result = staging.union_batches(bigint_df, double_df)
    assert result.dtypes == make_df(spark, [], schemas.LANDING).dtypes
    assert sorted(result.select("folio", "total").collect()) == [("007", 5.0)] * 2 + [
        ("8", 0.5)
    ]


def test_deduplication_within_file_is_independent_of_row_order(spark):
    versions = [
        make_document("A", nit=nit, name=name)
        for nit, name in [("1", None), (None, "1"), ("2", "")]
    ]
    inputs = (
        versions,
        versions[::-1],
        [*versions[1:], versions[0]],
        versions[:2],
        versions[1::-1],
    )
    results = [
        silver.build_silver_documents(make_df(spark, rows)).first() for rows in inputs
    ]
    assert results[0] == results[1] == results[2] and results[3] == results[4]
