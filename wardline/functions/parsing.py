"""Strict, lenient-on-failure parsers for text cells.

Every parser accepts exactly one textual shape and returns NULL for anything else, without raising,
whatever the session's ANSI mode or time-parser policy.  Each one is a shape test (``rlike``) that
guards a ``try_cast``: the shape test rejects near misses such as ``2024-1-2`` or an ISO ``T``, and
the cast rejects impossible calendar values such as ``1984-02-30``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# optional sign, digits, optional fraction and exponent; or NaN or (signed) Infinity
NUMBER_SHAPE = r"^\s*([+-]?\d+(\.\d+)?([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*\z"
# optional minus sign and digits; the cast rejects values beyond 32 bits
INT_SHAPE = r"^-?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; other shapes and impossible dates are NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def parse_local_datetime(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` local wall-clock text to ``timestamp_ntz``.

    No time zone is applied, so a wall time that a daylight-saving jump skips in the session's
    zone is kept as written.
    """
    c = _col(c)
    return F.when(c.rlike(DATETIME_SHAPE), c.try_cast("timestamp_ntz"))


def parse_instant(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text written in UTC to an instant (``timestamp``).

    The text is suffixed with ``Z`` before the cast, so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(DATETIME_SHAPE), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def is_number_text(c: Column | str) -> Column:
    """True when the text has the shape of a number (white space around it allowed)."""
    return _col(c).rlike(NUMBER_SHAPE)


def parse_number(c: Column | str) -> Column:
    """Number text to double: ``12.50``, `` 45.00``, ``1e3``, ``-15``, ``NaN``, ``Infinity``.

    Thousands separators, currency signs, units and words are NULL.
    """
    c = _col(c)
    return F.when(is_number_text(c), F.trim(F.regexp_replace(c, r"^\s+|\s+$", "")).try_cast("double"))


def is_int_text(c: Column | str) -> Column:
    return _col(c).rlike(INT_SHAPE)


def parse_int(c: Column | str) -> Column:
    """Optional minus and digits to a 32-bit int; ``45.0``, ``abc`` and overflow are NULL."""
    c = _col(c)
    return F.when(is_int_text(c), c.try_cast("int"))
