"""Four generic data quality checks that work on any table and column.

Regardless of the number of checks, each table is scanned once and there is one shuffle. Each check
emits candidate violations, parent tables emit their valid keys, and a single aggregation by check
and value determines which candidates are actual violations.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, count, lit, when
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from cuadre import schemas
from cuadre.session import create_literal_table
from cuadre.sources.catalog import quoted, sql_string_literal

log = logging.getLogger(__name__)

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

_CHECK_KEY_COLUMNS = ("table_name", "column_name", "check_name")
_CHECK_METADATA_SCHEMA = StructType(
    schemas.fields(
        check=IntegerType(),
        **dict.fromkeys(_CHECK_KEY_COLUMNS, StringType()),
        runnable=BooleanType(),
    )
)


@dataclass(frozen=True)
class Check:
    """A data quality rule for a single column. Only ``not_null`` fails on nulls.

    ``accepted_values`` requires ``values``. ``relationships`` requires ``parent``: a table name and
    a column of the same type that must contain every value.
    """

    table: str
    column: str
    kind: str
    values: Sequence[str | int | float] = ()
    parent: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.kind not in (UNIQUE, NOT_NULL, ACCEPTED_VALUES, RELATIONSHIPS):
            raise ValueError(f"Unknown kind of check: {self.kind!r}")
        if (self.kind == ACCEPTED_VALUES) != bool(self.values):
            raise ValueError(
                f"Values go with {ACCEPTED_VALUES} checks, and only with those"
            )
        if (self.kind == RELATIONSHIPS) != bool(self.parent):
            raise ValueError(
                f"A parent goes with {RELATIONSHIPS} checks, and only with those"
            )

    def suspect_sql(self) -> str:
        """Return the SQL predicate that selects rows that may violate the rule."""
        column = quoted(self.column)
        if self.kind == ACCEPTED_VALUES:
            literals = (
                sql_string_literal(v) if isinstance(v, str) else repr(v)
                for v in self.values
            )
            return f"{column} NOT IN ({', '.join(literals)})"
        return f"{column} IS NULL" if self.kind == NOT_NULL else f"{column} IS NOT NULL"

    def can_run(self, tables: Mapping[str, DataFrame]) -> bool:
        """Return whether all tables and columns referenced by the check exist."""
        required = [(self.table, self.column), *([self.parent] if self.parent else [])]
        return all(
            name in tables and column in tables[name].columns
            for name, column in required
        )


def _probe_sql(check_id: int, column: str, condition: str, is_parent: bool) -> str:
    return (
        f"struct({check_id} AS check, CAST({quoted(column)} AS STRING) AS value, "
        f"{condition} AS emitted, {is_parent} AS clears)"
    )


def _build_check_metadata(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (i, c.table, c.column, c.kind, c.can_run(tables)) for i, c in enumerate(checks)
    ]
    return create_literal_table(spark, rows, _CHECK_METADATA_SCHEMA)


def _count_invalid_values(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    shared_scans: Mapping[str, str],
) -> DataFrame:
    """Count rows per invalid ``value`` for each runnable ``check`` (an index into ``checks``)."""
    probes = defaultdict(list)
    for check_id, check in enumerate(checks):
        if not check.can_run(tables):
            continue
        probes[check.table].append(
            _probe_sql(check_id, check.column, check.suspect_sql(), False)
        )
        if check.parent:
            parent_table, parent_column = check.parent
            probes[parent_table].append(
                _probe_sql(check_id, parent_column, "true", True)
            )
    for name, scan_table in shared_scans.items():
        if name in probes:
            probes[scan_table] += probes.pop(name)

    probe_dfs = [
        tables[name].selectExpr(f"inline(array({', '.join(probe_exprs)}))")
        for name, probe_exprs in probes.items()
    ]
    empty_df = _build_check_metadata(tables, []).selectExpr(
        f"inline(array({_probe_sql(0, 'check', 'false', False)}))"
    )
    is_unique_check = col("check").isin(
        [i for i, c in enumerate(checks) if c.kind == UNIQUE]
    )
    return (
        reduce(DataFrame.union, probe_dfs, empty_df)
        .filter("emitted")
        .groupBy("check", "value")
        .agg(count("*").alias("row_count"), bool_or("clears").alias("cleared"))
        .filter(~col("cleared") & ~(is_unique_check & (col("row_count") == 1)))
    )


def find_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each check's invalid values as strings, with row counts. Empty if all checks pass."""
    for check in checks:
        if not check.can_run(tables):
            raise ValueError(f"A table or column is missing for {check}")
    check_metadata = broadcast(_build_check_metadata(tables, checks))
    violations = _count_invalid_values(tables, checks, {}).join(check_metadata, "check")
    return violations.select(*_CHECK_KEY_COLUMNS, "value", "row_count")


def run_check_suite(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    shared_scans: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``failures`` and ``passed`` for every check. A failing check never stops the others.

    ``unique`` and ``accepted_values`` count invalid values; the other two count rows. A check whose
    table or column is missing has null failures and doesn't pass. ``shared_scans`` optionally maps
    a table to another with the same rows and extra columns, so both are checked in one scan.
    """
    for check in checks:
        if not check.can_run(tables):
            log.warning("A table or column is missing for %s", check)
    violation_counts = (
        _count_invalid_values(tables, checks, shared_scans or {})
        .groupBy("check")
        .agg(count("*").alias("value_count"), F.sum("row_count").alias("row_count"))
    )
    counts_values = col("check_name").isin(UNIQUE, ACCEPTED_VALUES)
    failure_count = when(counts_values, col("value_count")).otherwise(col("row_count"))
    failures = when(col("runnable"), coalesce(failure_count, lit(0)))
    return (
        _build_check_metadata(tables, checks)
        .join(broadcast(violation_counts), "check", "left")
        .select(
            *_CHECK_KEY_COLUMNS,
            failures.alias("failures"),
            failures.eqNullSafe(0).alias("passed"),
        )
    )


def _run_single_check(check: Check, **tables: DataFrame) -> DataFrame:
    return find_violations(tables, [check]).select("value", "row_count")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once."""
    return _run_single_check(Check("rows", column, UNIQUE), rows=df)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(Check("rows", column, NOT_NULL).suspect_sql())


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str | int | float]
) -> DataFrame:
    """Return the non-null values of ``column`` that are not in ``values``."""
    return _run_single_check(
        Check("rows", column, ACCEPTED_VALUES, values=values), rows=df
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the non-null foreign keys with no match in ``parent_column`` of ``parent``."""
    check = Check("child", column, RELATIONSHIPS, parent=("parent", parent_column))
    return _run_single_check(check, child=child, parent=parent)
