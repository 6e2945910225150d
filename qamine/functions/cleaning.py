"""Column expressions that repair raw export values.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-time layouts of the export; \z, unlike $, allows no final newline.
DATETIME_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})\z"
DATETIME_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"


def blank_to_null(c: Column) -> Column:
    """Exactly '' becomes NULL; ' ' and 'NA' stay as they are."""
    return F.when(c != F.lit(""), c)


def normalize_newlines(c: Column) -> Column:
    """A CRLF pair becomes a single LF, as text-mode readers deliver it."""
    return F.replace(c, F.lit("\r\n"), F.lit("\n"))


def trim_white_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_int_text(c: Column, on_error: str = "null") -> Column:
    """Integer text to int.

    White space around the digits is ignored.  Anything that is not an
    optionally signed decimal integer within int range is malformed: it becomes
    NULL, or with ``on_error='fail'`` the query fails when such a value is read.
    """
    trimmed = trim_white_space(c)
    parsed = F.when(trimmed.rlike(SIGNED_INTEGER), trimmed.try_cast("int"))
    if on_error == "null":
        return parsed
    if on_error == "fail":
        return F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("malformed integer text: "), c)),
        ).otherwise(parsed).cast("int")
    raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")


def bad_integer_text(c: Column) -> Column:
    """True for non-NULL text that :func:`parse_int_text` would reject."""
    trimmed = trim_white_space(c)
    ok = trimmed.rlike(SIGNED_INTEGER) & trimmed.try_cast("int").isNotNull()
    return c.isNotNull() & ~ok


def parse_datetime_text(c: Column) -> Column:
    """Date-time text to timestamp_ntz.

    Accepts 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SS.fff' and
    'YYYY/MM/DD H:MM' when they name a real calendar instant; anything else
    (the zero date, '', junk) gives NULL.
    """
    with_seconds = F.concat(F.translate(c, "/", "-"), F.lit(":00"))
    return F.when(c.rlike(DATETIME_DASH), c.try_cast("timestamp_ntz")).when(
        c.rlike(DATETIME_SLASH), with_seconds.try_cast("timestamp_ntz"))


def parse_date_text(c: Column) -> Column:
    """'YYYY-MM-DD' naming a real date to date; anything else gives NULL."""
    return F.when(c.rlike(DATE_ONLY), c.try_cast("date"))


def truncate_text(c: Column, max_length: int) -> Column:
    """Keeps the first ``max_length`` characters (code points)."""
    return F.when(F.char_length(c) > max_length, F.substring(c, 1, max_length)).otherwise(c)
