"""Statistical helpers as Column expressions.

Tail probabilities call the special functions of Apache Commons Math, which
ships with Spark, through ``reflect``.  Use them only on aggregated rows (one
row per market or per coefficient), never on raw facts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_two_sided_p(z) -> Column:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt 2)."""
    zc = _col(z).cast("double")
    arg = F.abs(zc) / F.lit(math.sqrt(2.0))
    return F.when(
        zc.isNotNull() & ~F.isnan(zc),
        F.reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double"),
    )


def student_t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom:
    the regularised incomplete beta I(df / (df + t^2); df / 2, 1 / 2)."""
    tc = _col(t).cast("double")
    dfc = _col(df).cast("double")
    x = dfc / (dfc + tc * tc)
    return F.when(
        tc.isNotNull() & (dfc > 0) & ~F.isnan(tc),
        F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, dfc / F.lit(2.0), F.lit(0.5)).cast(
            "double"
        ),
    )


# A column counts as constant when its standard deviation is below this
# fraction of its mean magnitude: means of identical values can differ in
# the last bit, and correlating that noise would be meaningless.
RELATIVE_SPREAD_FLOOR = 1e-10


def varies(sum_sq, n, mean) -> Column:
    """Aggregate-level test that a column is not constant."""
    floor = _col(n).cast("double") * (F.lit(RELATIVE_SPREAD_FLOOR) * F.abs(_col(mean))) ** 2
    return _col(sum_sq) > floor


def pearson_from_moments(y, x) -> Column:
    """Aggregate: Pearson correlation over rows where both are non-NULL.

    NULL (never an error) when fewer than two rows or either side is
    constant (see :data:`RELATIVE_SPREAD_FLOOR`).
    """
    yc, xc = _col(y), _col(x)
    n = F.regr_count(yc, xc)
    sxx, syy = F.regr_sxx(yc, xc), F.regr_syy(yc, xc)
    ok = varies(sxx, n, F.regr_avgx(yc, xc)) & varies(syy, n, F.regr_avgy(yc, xc))
    r = F.when(ok, F.try_divide(F.regr_sxy(yc, xc), F.sqrt(sxx * syy)))
    # least/greatest skip NULLs, so clamp only defined values.
    return F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def correlation_p_value(r, n) -> Column:
    """Two-sided p-value of a correlation ``r`` over ``n`` rows from Student's
    t with n - 2 degrees of freedom; 0 when |r| = 1, NULL when r is NULL or
    n < 3."""
    rc, nc = _col(r), _col(n).cast("double")
    df = nc - F.lit(2.0)
    t = rc * F.sqrt(F.try_divide(df, F.lit(1.0) - rc * rc))
    return (
        F.when(rc.isNull() | (nc < 3), F.lit(None).cast("double"))
        .when(F.abs(rc) >= F.lit(1.0), F.lit(0.0))
        .otherwise(student_t_two_sided_p(t, df))
    )


def omnibus_normality(skew, kurtosis, n) -> tuple[Column, Column]:
    """D'Agostino-Pearson K^2 statistic and its chi-square(2) p-value from
    the biased skewness, the (non-excess) kurtosis and the row count; NULL
    for fewer than 8 rows.  The skewness and kurtosis transforms are those of
    D'Agostino, Belanger and D'Agostino (1990)."""
    g1, b2, nn = _col(skew), _col(kurtosis), _col(n).cast("double")
    y = g1 * F.sqrt((nn + 1) * (nn + 3) / (6.0 * (nn - 2)))
    beta2 = 3.0 * (nn * nn + 27 * nn - 70) * (nn + 1) * (nn + 3) / ((nn - 2) * (nn + 5) * (nn + 7) * (nn + 9))
    w2 = -1.0 + F.sqrt(2.0 * (beta2 - 1))
    delta = 1.0 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    ya = F.when(y == 0, F.lit(1.0)).otherwise(y) / alpha
    z1 = delta * F.log(ya + F.sqrt(ya * ya + 1))
    e = 3.0 * (nn - 1) / (nn + 1)
    varb2 = 24.0 * nn * (nn - 2) * (nn - 3) / ((nn + 1) * (nn + 1) * (nn + 3) * (nn + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sb1 = 6.0 * (nn * nn - 5 * nn + 2) / ((nn + 7) * (nn + 9)) * F.sqrt(6.0 * (nn + 3) * (nn + 5) / (nn * (nn - 2) * (nn - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    denom = 1 + x * F.sqrt(2.0 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2.0 / a) / F.abs(denom), F.lit(1.0 / 3.0))
    z2 = (1 - 2.0 / (9.0 * a) - term2) / F.sqrt(2.0 / (9.0 * a))
    k2 = F.when(nn >= 8, z1 * z1 + z2 * z2)
    return k2, F.exp(-k2 / 2.0)
