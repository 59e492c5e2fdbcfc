"""Test the money, date, name normalization and pseudonymization functions."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cuadre.functions import dates, money, text
from cuadre.functions.privacy import Pseudonymizer
from tests.builders import SALT, pseudonymize, table


def evaluate(spark, data_type, values, expression):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow()[0].to_pylist()


def test_to_money_uses_shortest_decimal_and_rounds_half_away_from_zero(spark):
    amounts = [0.1, 594999.99, 5e-10, -5e-10, 4.9e-10, 123456789012345.67, None]
    expected = ["0.1", "594999.99", "1e-9", "-1e-9", "0", "123456789012345.67"]
    assert evaluate(spark, "double", amounts, money.to_money("x")) == [
        *map(Decimal, expected),
        None,
    ]


def test_money_arithmetic_preserves_nine_decimal_places(spark):
    large = Decimal("99999999999999999.999999999")
    tiny = Decimal("0.000000001")
    df = table(
        spark,
        f"a {money.MONEY_SQL_TYPE}, b {money.MONEY_SQL_TYPE}, signo int",
        [(large, tiny, -1)],
    )
    result_df = df.select(
        money.add_money("a", "b", "b"),
        money.subtract_money("a", "b"),
        money.apply_sign("a"),
    )
    assert tuple(result_df.first()) == (large + 2 * tiny, large - tiny, -large)
    assert {data_type for _, data_type in result_df.dtypes} == {money.MONEY_SQL_TYPE}


def test_issue_date_parsing_requires_exact_format_and_valid_date(spark):
    valid = {
        "31-01-2026": date(2026, 1, 31),
        "2-1-2026": date(2026, 1, 2),
        "29-02-2024": date(2024, 2, 29),
        "10-10-1582": date(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "29-02-2026",
        "29-02-1500",
        "00-00-0000",
        "01-01-0000",
        "07-03-26",
    ]
    invalid += [
        "2026-01-31",
        " 1-1-2026",
        "1-1-2026\n",
        "1-1-2026 00:00:00",
        "١-١-٢٠٢٦",
        "1/1/2026",
    ]
    parsed = evaluate(
        spark, "string", [*valid, *invalid], dates.try_parse_issue_date("x")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_reception_times_parse_as_utc_even_in_dst_gap(spark):
    invalid = [
        None,
        "2026-02-30T08:00:00",
        "2026-01-31 08:00:00",
        "2026-01-31T24:00:00",
    ]
    invalid += [
        "2026-01-31T08:00:00-05:00",
        "2026-01-31T08:00:60",
        "2026-01-31",
        "pendiente",
    ]
    parsed = evaluate(
        spark,
        "string",
        ["2026-03-08T02:30:00", *invalid],
        dates.parse_reception_time("x"),
    )
    assert parsed == [
        datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc),
        *[None] * len(invalid),
    ]


def test_load_times_format_as_utc_with_second_precision(spark):
    timestamps = [
        datetime(2026, m, d, h, 30, 5, 999, timezone.utc)
        for m, d, h in [(3, 8, 2), (11, 1, 6)]
    ]
    assert evaluate(spark, "timestamp", timestamps, dates.format_load_time("x")) == [
        "2026-03-08T02:30:05+00:00",
        "2026-11-01T06:30:05+00:00",
    ]
    assert evaluate(spark, "timestamp", timestamps, dates.utc_date("x")) == [
        t.date() for t in timestamps
    ]


def test_header_normalization_matches_in_python_and_spark(spark):
    header_to_column = {
        "Fecha Emisión": "fecha_emision",
        "Fecha Emisión ": "fecha_emision",
        "CUFE/CUDE": "cufe_cude",
        "__Nº  ﬁscal (2)": "no_fiscal_2",
        "Straße": "strae",
        "¿?": "",
    }
    assert [text.column_name(header) for header in header_to_column] == list(
        header_to_column.values()
    )
    assert evaluate(spark, "string", header_to_column, text.snake_case("x")) == list(
        header_to_column.values()
    )
    assert all(text.column_name(name) == name for name in header_to_column.values())


def test_normalize_name_ignores_case_accents_and_punctuation(spark):
    names = ["Ñandú S.A.S.", " ÑANDÚ sas", "...", None]
    normalized = evaluate(spark, "string", names, text.normalize_name("x"))
    assert normalized == ["nandusas", "nandusas", "", None]


def test_pseudonyms_are_salted_hashes_of_unmodified_input(spark):
    values = ["2001", "Peña", " 2001", "", None]
    actual = evaluate(spark, "string", values, Pseudonymizer(spark, SALT)("x"))
    assert actual == [pseudonymize(value) for value in values]
    assert actual[:2] == ["4ddf0ab5b102ee9a", "3766a6a57bdf352f"]


def test_salt_is_required_and_not_exposed_in_query_plans(spark, capsys):
    with pytest.raises(ValueError, match="salt is required"):
        Pseudonymizer(spark, "")
    # Fake secret used only in this test.
    secret = "not-for-the-logs"
    hashed_df = spark.range(3).select(
        Pseudonymizer(spark, secret)(col("id").cast("string"))
    )
    hashed_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        hashed_df.explain(mode)
    assert secret not in capsys.readouterr().out
