"""Predict missing payment terms and categories for documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    element_at,
    lit,
    when,
)

from cuadre.functions.money import zero_if_null
from cuadre.learning.classifier import (
    TEST,
    TRAIN,
    Classifier,
    binary_metrics,
    split_by_day,
)
from cuadre.models.facts import filter_commercial_documents
from cuadre.operators.joins import salted_join
from cuadre.scratch import checkpoint
from cuadre.sources.catalog import replace_folder
from cuadre.vocabulary import CASH_CODE, CREDIT_CODE

# Pseudo-count for smoothing each counterparty's credit rate towards the global rate.
_PRIOR_DOCUMENTS = 2

# Rounding lets duplicate examples be aggregated, which keeps the training set small at any scale.
_PAYMENT_TERM_FEATURES = {
    "categoria": "categoria",
    "medio_de_pago": "medio_de_pago",
    "divisa": "divisa",
    "log_total": "round(ln(1 + abs(double(total))), 1)",
    "no_total": "total IS NULL",
}

# Document type is excluded because suggestions are needed precisely when the type is unseen.
_CATEGORY_FEATURES = {
    "direction": "lower(trim(grupo))",
    "series": "concat(lower(trim(grupo)), ':', nvl(regexp_replace(prefijo, '[0-9]', ''), '-'))",
    "no_series": "prefijo IS NULL",
    "no_currency": "divisa IS NULL",
    "no_payment": "forma_de_pago IS NULL AND medio_de_pago IS NULL",
    "has_vat": "iva <> 0",
    "has_withholding": "rete_renta <> 0",
    "magnitude": "string(ceil(log10(1 + abs(double(total)))))",
}


def _with_credit_log_odds(documents: DataFrame) -> DataFrame:
    """Add ``habit``, the counterparty's leave-one-out log odds of credit in the training set."""
    train_df = documents.filter(col("split") == TRAIN)
    label = col("is_credit").cast("int")
    global_rate = train_df.agg(
        (zero_if_null(F.sum(label)) + 1) / (count("*") + 2)
    ).scalar()
    counterparty_stats = train_df.groupBy("nit_tercero").agg(
        count("*").alias("seen"), F.sum(label).alias("on_credit")
    )
    # Exclude each training document's own label to prevent target leakage.
    own_label = when(col("split") == TRAIN, label)
    doc_count = zero_if_null("seen") - own_label.isNotNull().cast("int")
    credit_count = zero_if_null("on_credit") - zero_if_null(own_label)
    smoothed_rate = (credit_count + global_rate * _PRIOR_DOCUMENTS) / (
        doc_count + _PRIOR_DOCUMENTS
    )
    return (
        salted_join(
            documents, counterparty_stats, ["nit_tercero"], spread_by="cufe_cude"
        )
        .withColumn("share", smoothed_rate)
        .withColumn("habit", F.expr("round(ln(share / (1 - share)), 1)"))
    )


def impute_payment_terms(classified: DataFrame, folder: str) -> DataFrame:
    """Predict the credit probability of commercial documents that are held out or lack known terms.

    Saves the model and its test metrics under ``folder``, then scores with the saved model. The
    baseline in the metrics uses only the counterparty's credit rate.
    """
    spark = classified.sparkSession
    terms_code = col("forma_de_pago")
    is_credit = when(terms_code.isin(CASH_CODE, CREDIT_CODE), terms_code == CREDIT_CODE)
    documents = filter_commercial_documents(classified).select(
        "cufe_cude",
        "nit_tercero",
        split_by_day(is_credit).alias("split"),
        is_credit.alias("is_credit"),
        *(F.expr(expr).alias(name) for name, expr in _PAYMENT_TERM_FEATURES.items()),
    )
    examples = checkpoint(_with_credit_log_odds(checkpoint(documents)))
    is_train = col("split") == TRAIN
    model = Classifier.fit(
        examples.filter(is_train), "is_credit", [*_PAYMENT_TERM_FEATURES, "habit"]
    )
    model.save(spark, folder)

    scored = (
        Classifier.load(spark, folder)
        .score(examples.filter(~is_train))
        .withColumn("credit_probability", col("chances")[1])
    )
    test_df = scored.filter(col("split") == TEST)
    metrics = binary_metrics(
        test_df, "is_credit", "credit_probability", baseline="share"
    )
    replace_folder(metrics, f"{folder}/metrics")
    return scored.select("cufe_cude", "split", "is_credit", "credit_probability")


def suggest_document_category(classified: DataFrame, folder: str) -> DataFrame:
    """Predict a category for documents that match no rule and for held-out documents.

    Predictions are suggestions for rule maintainers; the rules are not modified. Saves the model
    and its per-category test accuracy under ``folder``, and scores with the saved model.
    """
    spark = classified.sparkSession
    output_cols = ("cufe_cude", "split", "categoria")
    examples = checkpoint(
        classified.withColumn("split", split_by_day(col("categoria"))).selectExpr(
            *output_cols,
            *(f"{expr} AS {name}" for name, expr in _CATEGORY_FEATURES.items()),
        )
    )
    is_train = col("split") == TRAIN
    train_df = examples.filter(is_train)
    inference_df = examples.filter(~is_train)
    # Safe to collect: the number of categories is bounded by the number of rules.
    categories = sorted(
        name for (name,) in train_df.select("categoria").distinct().collect()
    )
    if not categories:
        return inference_df.selectExpr(
            *output_cols, "string(NULL) AS suggested", "double(NULL) AS confidence"
        )
    Classifier.fit(train_df, "categoria", list(_CATEGORY_FEATURES), categories).save(
        spark, folder
    )

    model = Classifier.load(spark, folder)
    confidence = array_max("chances")
    best_index = array_position("chances", confidence).cast("int")
    suggestions = model.score(inference_df).select(
        *output_cols,
        element_at(lit(model.classes), best_index).alias("suggested"),
        confidence.alias("confidence"),
    )
    accuracy = (
        suggestions.filter(col("split") == TEST)
        .groupBy("categoria")
        .agg(
            count("*").alias("test_rows"),
            F.expr("avg(int(suggested = categoria)) AS accuracy"),
        )
    )
    replace_folder(accuracy, f"{folder}/metrics")
    return suggestions
