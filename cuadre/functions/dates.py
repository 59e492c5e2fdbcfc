"""Date and time helpers for export data. All times are UTC, regardless of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofweek,
    element_at,
    expr,
    floor,
    lit,
    month,
    months_between,
    sequence,
    substring,
    timestamp_add,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

from cuadre.vocabulary import DAY_NAMES, MONTH_NAMES

# Spark's parsers accept padding and trailing text, so the full string is matched first.
_DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"

ISO_TIME_FORMAT = "yyyy-MM-ddTHH:mm:ss"

# Regex for each supported time format field. XXX is the UTC offset.
_TIME_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), "[0-9]{2}"),
    "XXX": "[+-][0-9]{2}:[0-9]{2}",
}


def try_issue_date_sql(column: str = "fecha_emision") -> str:
    """Build SQL that parses a day-month-year string as a date, or yields null if it is invalid."""
    year_first = f"array_join(reverse(split({column}, '-')), '-')"
    return f"CASE WHEN {column} RLIKE r'{_DAY_MONTH_YEAR_PATTERN}' THEN try_cast({year_first} AS DATE) END"


def issue_date_sql(column: str = "fecha_emision") -> str:
    """Build SQL that parses a day-month-year string as a date, failing the job if it is invalid."""
    error_message = f"concat('Invalid issue date: ', coalesce({column}, 'null'))"
    return f"coalesce({try_issue_date_sql(column)}, raise_error({error_message}))"


def parse_timestamp_sql(column: str, time_format: str) -> str:
    """Build SQL that parses a timestamp in exactly this format, or yields null if it is invalid.

    The whole string must match. A format requires ``yyyy``, ``MM`` and ``dd``, and may include
    ``HH``, ``mm``, ``ss`` and an offset ``XXX`` such as ``-05:00``; without an offset, UTC is
    assumed. All other characters are matched literally.
    """
    parts = re.split(f"({'|'.join(_TIME_FIELD_PATTERNS)})", time_format)
    fields = parts[1::2]
    if len(fields) > len(set(fields)) or not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(
            f"A time format needs yyyy, MM and dd, and no field twice: {time_format}"
        )
    parts[0::2] = (
        "".join(rf"\x{{{ord(c):X}}}" for c in literal) for literal in parts[0::2]
    )
    parts[1::2] = (f"({_TIME_FIELD_PATTERNS[field]})" for field in fields)
    pattern = rf"\A{''.join(parts)}\z"

    replacements = {"HH": "00", "mm": "00", "ss": "00", "XXX": "Z"}
    replacements |= {
        field: f"${group_index}" for group_index, field in enumerate(fields, start=1)
    }
    iso_template = "{yyyy}-{MM}-{dd}T{HH}:{mm}:{ss}{XXX}".format_map(replacements)
    parsed = f"try_cast(regexp_replace({column}, r'{pattern}', '{iso_template}') AS TIMESTAMP_LTZ)"
    return f"CASE WHEN {column} RLIKE r'{pattern}' THEN {parsed} END"


def reception_time_sql(
    column: str = "fecha_recepcion", formats: Sequence[str] = (ISO_TIME_FORMAT,)
) -> str:
    """Build SQL that parses a timestamp with the first matching format; null if none matches."""
    return f"coalesce({', '.join(parse_timestamp_sql(column, time_format) for time_format in formats)})"


def try_parse_issue_date(column: str = "fecha_emision") -> Column:
    """Parse a string column as an issue date; invalid values become null."""
    return expr(try_issue_date_sql(column))


def parse_issue_date(column: str = "fecha_emision") -> Column:
    """Parse a string column as an issue date; invalid values fail the job."""
    return expr(issue_date_sql(column))


def parse_reception_time(column: str = "fecha_recepcion") -> Column:
    """Parse a string column as a reception timestamp; invalid values become null."""
    return expr(reception_time_sql(column))


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def format_load_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss+00:00``, which sorts chronologically."""
    truncated = substring(to_utc_timestamp_ntz(timestamp).cast("string"), 1, 19)
    return concat(translate(truncated, " ", "T"), lit("+00:00"))


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole months between two month-start dates."""
    return months_between(end, start).cast("int")


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of month-start dates from ``start`` to ``end``, inclusive."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def _name_at_position(names: tuple[str, ...], position: Column) -> Column:
    return element_at(lit(list(names)), position)


def month_name(date_col: Column | str) -> Column:
    """Return the Spanish name of a date's month."""
    return _name_at_position(MONTH_NAMES, month(date_col))


def day_name(date_col: Column | str) -> Column:
    """Return the Spanish name of a date's weekday."""
    return _name_at_position(DAY_NAMES, dayofweek(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5
