"""Calendar dimension at daily grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, month, quarter, sequence, year

from cuadre.functions.dates import (
    day_name,
    is_weekend,
    month_label,
    month_name,
    truncate_to_month,
)

CALENDAR = "dim_fecha"


def get_calendar_bounds(documents_df: DataFrame) -> DataFrame:
    """Return one row with the first (``inicio``) and last (``fin``) day of the documents' years."""
    return documents_df.selectExpr(
        "make_date(year(min(periodo)), 1, 1) AS inicio",
        "make_date(year(max(periodo)), 12, 31) AS fin",
    )


def build_calendar_dimension(documents_df: DataFrame) -> DataFrame:
    """Build ``dim_fecha``: one row per day of the years the documents span, with Spanish names."""
    dates_df = get_calendar_bounds(documents_df).select(
        explode(sequence("inicio", "fin")).alias("fecha")
    )
    return dates_df.withColumns(
        {
            "anio": year("fecha"),
            "trimestre": quarter("fecha"),
            "mes": month("fecha"),
            "anio_mes": month_label("fecha"),
            "periodo": truncate_to_month("fecha"),
            "nombre_mes": month_name("fecha"),
            "dia_semana": day_name("fecha"),
            "es_fin_de_semana": is_weekend("fecha"),
        }
    )
