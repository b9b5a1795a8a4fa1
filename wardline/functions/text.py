"""Text keys that need Unicode normalisation.

Spark has no built-in Unicode normalisation, so NFC runs in a vectorised pandas UDF, and so does
lower-casing of non-ASCII text, to get Python's full Unicode case mapping.  To keep the Python step
off the hot path it is applied only to rows that contain a non-ASCII character: ASCII text is
already in NFC and Spark's ``lower`` handles it exactly.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NON_ASCII = r"[^\x00-\x7F]"


# Python steps by name, applied left to right.
STEPS = {
    "nfc": ("nfc",),
    "lower": ("lower",),
    "lower_nfc": ("lower", "nfc"),
    "nfc_lower": ("nfc", "lower"),
}


def _make_udf(steps: tuple[str, ...]):
    """A pandas UDF applying ``steps``; its body uses only the standard library, so it ships to
    executors by value without the package being installed there."""

    @F.pandas_udf(StringType())
    def apply(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            for step in steps:
                v = unicodedata.normalize("NFC", v) if step == "nfc" else v.lower()
            return v

        return s.map(one)

    return apply


_UDFS = {name: _make_udf(steps) for name, steps in STEPS.items()}


def with_unicode(df: DataFrame, src: str, dst: str, steps: str) -> DataFrame:
    """Add ``dst`` = ``steps`` applied to ``src`` ("nfc", "lower", "lower_nfc", "nfc_lower").

    Only text with characters outside ASCII goes through Python; Spark's ``lower`` serves the rest.
    """
    c = F.col(src)
    ascii_value = F.lower(c) if "lower" in steps else c
    return df.withColumn(dst, F.coalesce(_UDFS[steps](F.when(c.rlike(NON_ASCII), c)), ascii_value))


def squeeze_spaces(c: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
