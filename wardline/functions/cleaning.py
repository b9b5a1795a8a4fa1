"""Imputation and clamping.  The default is applied before the bounds, so a NULL rating becomes
the default rather than the lower bound."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_default(c: Column | str, default) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def clamp(c: Column | str, default, lo, hi) -> Column:
    """NULL to ``default``, then into ``[lo, hi]``."""
    return F.least(F.greatest(fill_default(c, default), F.lit(lo)), F.lit(hi))


def floor_at(c: Column | str, default, lo) -> Column:
    """NULL to ``default``, then at least ``lo``; no upper bound.  NaN stays NaN, since Spark
    orders NaN above every number."""
    return F.greatest(fill_default(c, default), F.lit(lo))
