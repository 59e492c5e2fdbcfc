"""Text normalization for headers and names."""

import re
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)
from pyspark.sql.types import StringType

_WORD_PATTERN = re.compile("[a-z0-9]+")


def _extract_ascii_words(text: str) -> list[str]:
    """Strip accents and return the lowercase ASCII alphanumeric tokens."""
    ascii_text = "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))
    return _WORD_PATTERN.findall(ascii_text.lower())


def column_name(header: str) -> str:
    """Convert a header to a snake_case column name, e.g. ``Forma de Pago`` to ``forma_de_pago``."""
    return "_".join(_extract_ascii_words(header))


def ascii_fold(text: Column | str) -> Column:
    """Apply NFKD normalization and drop non-ASCII characters.

    Spark has no Unicode normalization, so this is a vectorized UDF. Callers apply it to distinct
    values rather than to every document.
    """

    @arrow_udf(StringType())
    def fold_batch(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), r"[^\x00-\x7f]+", ""
        )

    return fold_batch(text)


def snake_case(header: Column | str) -> Column:
    """Convert headers stored in a column to snake_case, matching ``column_name``."""
    words = regexp_extract_all(lower(ascii_fold(header)), lit(_WORD_PATTERN.pattern), 0)
    return array_join(words, "_")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents, whitespace and punctuation."""
    return regexp_replace(lower(ascii_fold(name)), "[^a-z0-9]+", "")
