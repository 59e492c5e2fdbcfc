"""Exact money arithmetic.

Money is ``decimal(38,9)`` in every table. Spark silently reduces the scale when a result would
need more than 38 digits, so these helpers cast operands to a lower precision to prevent that. The
``*_sql`` variants exist because catalog views are defined by SQL text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(38, 9)
MONEY_SQL_TYPE = MONEY_TYPE.simpleString()

# Holds one document's amount (below 10^18) and leaves room to multiply it by an int.
DOCUMENT_AMOUNT_SQL_TYPE = "decimal(27,9)"

# Holds a sum and leaves room for the carry of one addition.
_OPERAND_SQL_TYPE = "decimal(37,9)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money_sql(amount: str) -> str:
    """Build SQL that casts a double to the money type.

    The cast uses the double's shortest decimal form, rounded half away from zero to nine places.
    """
    return f"CAST({amount} AS {MONEY_SQL_TYPE})"


def subtract_money_sql(left: str, right: str) -> str:
    """Build SQL for the exact difference of two money values."""
    return (
        f"(CAST({left} AS {_OPERAND_SQL_TYPE}) - CAST({right} AS {_OPERAND_SQL_TYPE}))"
    )


def apply_sign_sql(amount: str) -> str:
    """Build SQL that multiplies a document's amount by ``signo``, negating credit notes."""
    return f"(signo * CAST({amount} AS {DOCUMENT_AMOUNT_SQL_TYPE}))"


def to_money(amount: str) -> Column:
    """Cast the named double column to the money type."""
    return expr(to_money_sql(amount))


def apply_sign(amount: str) -> Column:
    """Multiply the named money column by ``signo``."""
    return expr(apply_sign_sql(amount))


def add_money(*amounts: Column | str) -> Column:
    """Return the exact sum of money values, or null if any is null."""
    return reduce(
        lambda acc, x: acc.cast(_OPERAND_SQL_TYPE) + x.cast(_OPERAND_SQL_TYPE),
        map(_to_column, amounts),
    )


def subtract_money(left: Column | str, right: Column | str) -> Column:
    """Return the exact difference of two money values, or null if either is null."""
    return _to_column(left).cast(_OPERAND_SQL_TYPE) - _to_column(right).cast(
        _OPERAND_SQL_TYPE
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null amounts in rows matching ``where``, returning 0 if there are none."""
    return zero_if_null(
        F.sum(amount if where is None else when(where, _to_column(amount)))
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a ``sum_or_zero`` aggregate for each column, aliased to the column's name."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )
