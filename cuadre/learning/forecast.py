"""Forecast daily sales and purchases several weeks ahead for cash planning.

The model is multiplicative: typical weekday amount * monthly seasonality * yearly growth. It uses
the full history, rescaling each year to the level of the latest one and downweighting older years.
A few very large invoices dominate daily means, so the components use medians, which also suits
evaluation by absolute error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    month,
    percentile,
    struct,
    try_element_at,
    weekday,
    when,
)

from cuadre.functions.documents import in_category
from cuadre.functions.money import zero_if_null
from cuadre.operators.joins import broadcast_if_small
from cuadre.reports.results import aggregate_daily_amounts, fill_missing_days
from cuadre.scratch import checkpoint
from cuadre.sources.catalog import replace_folder
from cuadre.vocabulary import TRADE

# Exactly 52 weeks, so every weekday is equally represented.
_YEAR_DAYS = 364

# Growth and seasonal factors are clipped to [1 / limit, limit]. Seasonality is also damped by half
# because each month is observed only a few times.
_FACTOR_LIMIT = 1.5
_SEASONALITY_WEIGHT = 0.5

# Sample weight for days in the latest year. It halves for each earlier year, to a minimum of 1.
_LAST_YEAR_WEIGHT = 8


def _clip_factor(factor: Column) -> Column:
    filled = coalesce(factor, lit(1.0))
    return least(greatest(filled, lit(1 / _FACTOR_LIMIT)), lit(_FACTOR_LIMIT))


def _collect_map_by_category(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Build one map per category, keyed by weekday or month."""
    entries = collect_list(struct(key_col, value_col))
    return df.groupBy("categoria").agg(map_from_entries(entries).alias(value_col))


def fit_daily_model(history: DataFrame) -> DataFrame:
    """Fit one parameter row per category from gap-free days with ``amount`` and ``days_ago``."""
    is_last_year = col("age") == 0
    daily = history.selectExpr(
        "*",
        "weekday(fecha) AS weekday",
        "month(fecha) AS month",
        f"(days_ago - 1) div {_YEAR_DAYS} AS age",
    ).withColumn(
        "weight", expr(f"greatest(1, bigint({_LAST_YEAR_WEIGHT} * pow(0.5, age)))")
    )

    def safe_divide(amount_col: str, denominator: Column) -> Column:
        return when(denominator > 0, col(amount_col) / denominator)

    by_weekday, by_year = (
        Window.partitionBy("categoria", key) for key in ("weekday", "age")
    )
    daily = (
        daily.withColumn(
            "recent", median(when(is_last_year, col("amount"))).over(by_weekday)
        )
        .withColumn("level", median(safe_divide("amount", col("recent"))).over(by_year))
        .withColumn(
            "level", when(is_last_year, 1.0).when(col("level") > 0, col("level"))
        )
        .withColumn("scaled", col("amount") / col("level"))
        .withColumn(
            "typical", percentile("scaled", 0.5, col("weight")).over(by_weekday)
        )
    )
    # Weighted least-squares slope of the yearly log levels, anchored at the latest year.
    growth = expr(
        "exp(try_divide(-sum(weight * age * ln(level)), sum(weight * age * age)))"
    )
    yearly = daily.groupBy("categoria").agg(
        _clip_factor(growth).alias("growth"),
        (F.sum(when(is_last_year, col("amount"))) / _YEAR_DAYS).alias("yearly_mean"),
    )
    seasonality = percentile(safe_divide("scaled", col("typical")), 0.5, col("weight"))
    by_month = daily.groupBy("categoria", "month")
    monthly = by_month.agg(
        F.pow(_clip_factor(seasonality), _SEASONALITY_WEIGHT).alias("season")
    )
    weekdays = daily.select("categoria", "weekday", "typical").distinct()
    return yearly.join(
        _collect_map_by_category(weekdays, "weekday", "typical"), "categoria"
    ).join(_collect_map_by_category(monthly, "month", "season"), "categoria")


def apply_daily_model(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast`` to rows with ``categoria`` and ``fecha``, including future dates.

    Also adds ``baseline``, a naive forecast equal to the latest year's daily mean.
    """
    weekday_amount = try_element_at("typical", weekday("fecha"))
    seasonality = coalesce(try_element_at("season", month("fecha")), lit(1.0))
    return df.join(broadcast_if_small(model), "categoria", "left").select(
        *df.columns,
        zero_if_null(weekday_amount * seasonality * col("growth")).alias("forecast"),
        zero_if_null("yearly_mean").alias("baseline"),
    )


def forecast_daily_amounts(
    classified: DataFrame, folder: str, test_days: int = 56
) -> DataFrame:
    """Backtest on the latest ``test_days``, returning forecast and actual amounts.

    Fits on all earlier days. Saves the model, along with its mean absolute error and the
    baseline's, under ``folder``.
    """
    daily = aggregate_daily_amounts(classified.filter(in_category(*TRADE)))
    min_date, max_date = (
        daily.agg(agg_fn("fecha")).scalar() for agg_fn in (F.min, F.max)
    )
    test_start = date_sub(max_date, test_days - 1)
    series = checkpoint(
        fill_missing_days(daily, least(min_date, test_start), max_date).select(
            "categoria",
            "fecha",
            col("base_neta").alias("actual"),
            col("base_neta").cast("double").alias("amount"),
            datediff(test_start, "fecha").alias("days_ago"),
        )
    )
    model = replace_folder(
        fit_daily_model(series.filter("days_ago > 0")), f"{folder}/model"
    )
    predictions = apply_daily_model(series.filter("days_ago <= 0"), model)
    metrics = predictions.groupBy("categoria").agg(
        expr("avg(abs(forecast - amount)) AS error"),
        expr("avg(abs(baseline - amount)) AS baseline_error"),
    )
    replace_folder(metrics, f"{folder}/metrics")
    return predictions.select("categoria", "fecha", "actual", "forecast")
