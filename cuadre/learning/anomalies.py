"""Rank documents for audit by a multivariate anomaly score.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each signal is
discretized into bins and scored as the log ratio of the modal bin's count to that of the document's
bin, within its category. The method is unsupervised and every score is explainable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    datediff,
    desc,
    greatest,
    hour,
    lit,
    log,
)

from cuadre.functions.dates import to_utc_timestamp_ntz, utc_date
from cuadre.operators.joins import salted_join
from cuadre.operators.ordered import add_running_totals
from cuadre.scratch import checkpoint
from cuadre.vocabulary import EVENT

# SQL binning expressions by signal group. Each signal has at most a few hundred bins.
_SIGNAL_GROUPS = {
    "amount": {
        "size": "round(2 * log_total) * sign(amount)",
        "size_for_party": "if(party_documents >= 5, "
        "round(2 * (log_total - (party_log_sum - log_total) / (party_documents - 1))), 0)",
    },
    "taxes": {
        "vat_rate": "if(vat = 0, 0, "
        "greatest(-1, least(101, round(100 * try_divide(vat, amount - vat)))))",
        "withheld": "if(withheld = 0, 0, "
        "greatest(-1, least(21, ceil(20 * try_divide(withheld, amount)))))",
    },
    "timing": {
        "weekday": "weekday(fecha_emision)",
        "hour": "hour div 3",
        "lag": "sign(lag) * ceil(log2(1 + abs(lag)))",
    },
    "counterparty": {
        "familiarity": "if(nit_tercero IS NULL, -1, least(4, floor(log2(party_documents))))",
    },
}

_OUTPUT_COLUMNS = ("cufe_cude", "categoria", "nit_tercero", "fecha_emision", "total")


def _bin_signals(classified: DataFrame) -> DataFrame:
    """Return documents with one column per signal, holding a hash of (category, signal, bin)."""
    documents = checkpoint(
        classified.filter(~col("categoria").eqNullSafe(EVENT)).select(
            *_OUTPUT_COLUMNS,
            F.expr("double(total) AS amount"),
            F.expr("log10(1 + abs(double(total))) AS log_total"),
            F.expr("double(iva) AS vat"),
            F.expr(
                "double(rete_iva) + double(rete_renta) + double(rete_ica) AS withheld"
            ),
            hour(to_utc_timestamp_ntz("fecha_recepcion")).alias("hour"),
            datediff(utc_date("fecha_recepcion"), "fecha_emision").alias("lag"),
        )
    )
    counterparty_stats = documents.groupBy("nit_tercero").agg(
        count("log_total").alias("party_documents"),
        F.sum("log_total").alias("party_log_sum"),
    )
    bin_exprs = (
        f"xxhash64(categoria, '{signal}', bigint({expr})) AS {signal}"
        for signals in _SIGNAL_GROUPS.values()
        for signal, expr in signals.items()
    )
    enriched = salted_join(
        documents, counterparty_stats, ["nit_tercero"], spread_by="cufe_cude"
    )
    return enriched.selectExpr(*_OUTPUT_COLUMNS, *bin_exprs)


def score_document_anomalies(classified: DataFrame) -> DataFrame:
    """Rank all current documents, excluding events, by descending anomaly score.

    ``score`` is the sum of the amount, taxes, timing and counterparty scores; ``main_reason`` names
    the largest. A score of 0 means the document is in the most common bin for every signal.
    """
    documents = checkpoint(_bin_signals(classified))
    signals = [signal for signals in _SIGNAL_GROUPS.values() for signal in signals]
    max_bin_count = F.max("count").over(Window.partitionBy("categoria", "signal"))
    # One row per category, signal and bin.
    bin_scores = broadcast(
        documents.unpivot("categoria", signals, "signal", "cell")
        .groupBy("categoria", "signal", "cell")
        .count()
        .select("cell", log(max_bin_count / col("count")).alias("surprise"))
        .transform(checkpoint)
    )
    for signal in signals:
        documents = documents.join(
            bin_scores.toDF(signal, f"{signal}_surprise"), signal
        )

    # Signals within a group tend to be correlated, so use only the highest score.
    group_scores = {
        f"{group}_score": array_max(
            array(*(f"{signal}_surprise" for signal in group_signals))
        )
        for group, group_signals in _SIGNAL_GROUPS.items()
    }
    reasons = (
        F.expr(f"struct({g}_score AS score, '{g}' AS aspect)") for g in _SIGNAL_GROUPS
    )
    scored = documents.withColumns(group_scores).select(
        *_OUTPUT_COLUMNS,
        sum(map(col, group_scores)).alias("score"),
        *group_scores,
        greatest(*reasons)["aspect"].alias("main_reason"),
    )
    ranked = add_running_totals(
        scored, [], [desc("score"), "cufe_cude"], {"place": lit(1)}
    )
    return ranked.select("place", *scored.columns)
