"""Edge-case and brute-force tests for the matching reports that have no SQL reference."""

from __future__ import annotations

import unicodedata
from itertools import combinations

from cuadre.reports import credit_notes, master_data, queries
from tests.builders import classified, make_document


def normalize_name(name):
    decomposed = unicodedata.normalize("NFKD", name or "")
    return "".join(
        char for char in decomposed if char.isascii() and char.isalnum()
    ).lower()


def test_credit_note_matching_uses_90_day_lookback(spark):
    rows = [
        make_document("too early", "sale credit", "2025-12-31"),
        make_document("I1", day="2026-01-01"),
        make_document("I2", day="2026-01-01"),
        make_document("at limit", "sale credit", "2026-04-01"),
        make_document("past limit", "sale credit", "2026-04-02"),
    ]
    matched_df = credit_notes.match_credit_notes(classified(spark, rows))
    assert set(
        matched_df.select("cufe_cude", "invoice_id", "days_after").collect()
    ) == {
        ("too early", None, None),
        ("at limit", "I2", 90),
        ("past limit", None, None),
    }


def brute_force_similar_pairs(names):
    keys = {nit: normalize_name(name) for nit, name in names.items()}
    trigrams = {
        nit: {k[i : i + 3] for i in range(len(k) - 2)}
        for nit, k in keys.items()
        if len(k) > 2
    }
    scored_pairs = (
        (
            a,
            b,
            names[a],
            names[b],
            len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]),
        )
        for a, b in combinations(sorted(trigrams), 2)
    )
    return [pair for pair in scored_pairs if pair[-1] >= 0.8]


def test_name_shared_by_many_ids_yields_all_pairs_across_tiles(spark):
    variants = [
        "Comercializadora del Norte SAS",
        "COMERCIALIZADORA DEL NORTE S.A.",
        "ab",
        None,
    ]
    names = {str(nit): variants[nit % 4] for nit in range(60)}
    rows = [make_document(nit, nit=nit, name=name) for nit, name in names.items()]
    result = master_data.similar_counterparty_names(
        classified(spark, rows), tile_size=4
    ).collect()
    assert len(result) == 30 * 29 // 2
    assert sorted(result) == brute_force_similar_pairs(names)
