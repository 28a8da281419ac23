"""Numeric helpers.

Rounding scales the binary double by ``10**n`` before rounding, the way SQL
engines and pandas round doubles.  Spark's own ``round`` rounds the decimal
text of the double instead, so ``round(1.015, 2)`` would give 1.02 where the
binary value 1.01499... gives 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, an
# optional exponent.  Anything else (sentinels such as '--', 'NM', 'W', 'NA',
# Java-only forms such as '1.5d' or hex) is treated as missing.
_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text, strip_commas: bool = False) -> Column:
    """Text to DOUBLE; NULL when the trimmed text is not a plain number.

    With ``strip_commas`` thousands separators are removed first.  NaN and
    infinities never come out of this function.
    """
    t = F.trim(_col(text))
    if strip_commas:
        t = F.regexp_replace(t, ",", "")
    return F.when(t.rlike(_NUMBER_PATTERN), t.try_cast("double"))


def round_half_away(c, n: int) -> Column:
    """Round half away from zero on ``x * 10**n`` (SQL ``ROUND`` on doubles)."""
    scale = float(10 ** n)
    v = _col(c) * F.lit(scale)
    a = F.abs(v)
    r = F.rint(a)
    r = F.when(r - a == F.lit(-0.5), r + F.lit(1.0)).otherwise(r)
    return F.signum(v) * r / F.lit(scale)


def round_half_even(c, n: int) -> Column:
    """Round half to even on ``x * 10**n`` (pandas ``round`` on doubles)."""
    scale = float(10 ** n)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_divide(a, b) -> Column:
    """``a / b`` as DOUBLE, NULL when ``b`` is 0 or NULL (never an error)."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
