"""Derived columns: bands, ages, stay lengths, names and validity flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cost bands, highest threshold first: (lower bound, label); below every bound is the last label.
COST_BANDS = [(5000.0, "High Cost"), (1000.0, "Medium Cost"), (100.0, "Low Cost")]
COST_BAND_ELSE = "Minimal Cost"
# Age bands, lowest upper bound first: (exclusive upper bound, label); the rest is the last label.
AGE_BANDS = [(30, "Under 30"), (50, "30-49"), (70, "50-69")]
AGE_BAND_ELSE = "70+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c: Column | str, bands: Sequence[tuple[float, str]], otherwise: str, *, upper: bool) -> Column:
    """Fold a threshold list into one CASE expression.

    With ``upper=True`` a value takes the first label whose bound it is below; with ``upper=False``
    the first label whose bound it reaches.  NULL matches no comparison and takes ``otherwise``.
    """
    c = _col(c)
    expr = None
    for bound, label in bands:
        cond = c < F.lit(bound) if upper else c >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def cost_category(cost: Column | str) -> Column:
    """High / Medium / Low / Minimal Cost.  NULL and negatives are Minimal; NaN is High,
    because NaN compares above every number in Spark."""
    return band(cost, COST_BANDS, COST_BAND_ELSE, upper=False)


def age_group(age: Column | str) -> Column:
    """Under 30 / 30-49 / 50-69 / 70+.  A NULL age falls through to 70+."""
    return band(age, AGE_BANDS, AGE_BAND_ELSE, upper=True)


def age_at_admission(admission: Column | str, birth: Column | str) -> Column:
    """Admission year minus birth year, ignoring the birthday."""
    return F.year(_col(admission)) - F.year(_col(birth))


def length_of_stay_days(admission: Column | str, discharge: Column | str) -> Column:
    """Calendar days (midnights) from admission to discharge; negative when reversed."""
    return F.datediff(F.to_date(_col(discharge)), F.to_date(_col(admission)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name with one space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def present_text(c: Column | str) -> Column:
    """True for text that is neither NULL nor empty (a space counts as present); never NULL."""
    return F.coalesce(F.length(_col(c)) > 0, F.lit(False))


def valid_cost(cost: Column | str) -> Column:
    """True for a non-NULL cost that is not below 0 (NaN is valid); never NULL."""
    return F.coalesce(_col(cost) >= 0, F.lit(False))


def usable_cost(cost: Column | str) -> Column:
    """The cost when it is a number other than NaN, else NULL (for sums and means)."""
    c = _col(cost)
    return F.when(~F.isnan(c), c)


def finite_cost(cost: Column | str) -> Column:
    """The cost when it is finite (not NaN, not infinite), else NULL (for quantiles)."""
    c = _col(cost)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
