"""Deterministic pseudonymization of natural persons."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, sha2, substring
from pyspark.sql.types import StringType, StructField, StructType

from cuadre.session import create_literal_table

# A pseudonym is this many hex digits of SHA-256 over ``salt|value``; nulls are hashed as ``nan``.
_PSEUDONYM_DIGITS = 16
_NULL_PLACEHOLDER = "nan"


def require_salt(salt: str) -> None:
    """Reject an empty salt, since unsalted pseudonyms can be reversed by brute-forcing tax ids."""
    if not salt:
        raise ValueError("A salt is required to pseudonymize persons")


class Pseudonymizer:
    """Maps a value to a pseudonym stable across loads, so people can be counted but not identified.

    The salt is passed as a scalar subquery on a one-row table rather than as a literal. Literals
    are printed in query plans, which end up in event logs and error messages.
    """

    def __init__(self, spark: SparkSession, salt: str) -> None:
        require_salt(salt)
        schema = StructType([StructField("secret", StringType())])
        self._prefix = create_literal_table(spark, [(f"{salt}|",)], schema).scalar()

    def __call__(self, value: Column | str) -> Column:
        """Pseudonymize a string column."""
        salted = concat(self._prefix, coalesce(value, lit(_NULL_PLACEHOLDER)))
        return substring(sha2(salted, 256), 1, _PSEUDONYM_DIGITS)

    def of_missing(self) -> Column:
        """Return the pseudonym shared by all people with a null id."""
        return self(lit(_NULL_PLACEHOLDER))
