"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cuadre.session import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *"row key size count node root bucket block signals fences kept n_words tie at number".split(),
    *"piece start length ids score secrets label target epochs shard common a.b".split(),
)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating null as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text(seed: object, num_words: int) -> str:
    """Generate seeded random words with occasional line breaks."""
    rng = random.Random(str(seed))
    return "".join(
        "".join(rng.choices("aeinorstlé", k=rng.randint(2, 8)))
        + " \n"[rng.random() < 0.05]
        for _ in range(num_words)
    ).strip()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    return create_literal_table(
        spark, list(rows), StructType.fromDDL(schema)
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang, source])`` rows, plus conflicting columns."""
    padded_rows = ((*row, "en", "web")[:4] for row in rows)
    return table(spark, padded_rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, for comparison with ``sort_rows`` output."""
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` so the ordering is null-safe."""
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (901, None, "en", "web"),
    (902, "", None, "web"),
    (903, " \t\r\n\x0b\x0c", "en", None),
    (904, "One", None, None),
    (905, "two joined words \x1c stay\x85whole 😀 İß\x00", "en", "web"),
    (906, make_text("long", 60_000), "en", "web"),
    (907, "y" * 300_000, "en", "web"),
    (908, make_text("twice", 80), "en", None),
    (908, make_text("twice", 80), "en", None),
    (None, make_text("nameless", 70), None, "web"),
    (None, None, None, None),
    (-(2**63), make_text("least", 60), "en", "web"),
]
