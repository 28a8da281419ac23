"""Correlation and regression per market.

Everything is computed from grouped aggregates (sums of products), so a group
of any size costs one partial aggregation and no buffer of its rows.  Small
per-group matrix algebra (solving and inverting k x k matrices) runs in NumPy
inside ``mapInPandas`` over the aggregated table, one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.numeric import round_half_even
from gridlens.functions.stats import (
    omnibus_normality,
    varies,
    correlation_p_value,
    normal_two_sided_p,
    pearson_from_moments,
)
from gridlens.operators.loadstats import average_ranks

KEYS = ("market_id",)
SHARE_PRICE_COLUMNS = (
    "renewable_pct",
    "wind_pct",
    "solar_pct",
    "henry_hub_price",
    "implied_wholesale_price_proxy",
)


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = SHARE_PRICE_COLUMNS, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Pairwise-complete Pearson correlations, every ordered pair including
    the diagonal, rounded half-to-even to 3 places; NULL when undefined."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = [
        pearson_from_moments(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"_r{i}")
        for i, (a, b) in enumerate(pairs)
    ]
    wide = df.groupBy(*keys).agg(*aggs)
    cells = []
    for i, (a, b) in enumerate(pairs):
        cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{i}").alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"_r{i}").alias("r")))
    out = wide.select(*keys, F.inline(F.array(*cells)))
    return out.withColumn("r", round_half_even(F.col("r"), 3))


def _complete(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def pearson_test(
    df: DataFrame,
    x: str = "renewable_pct",
    y: str = "implied_wholesale_price_proxy",
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Pearson r with a two-sided Student-t p-value per group."""
    d = _complete(df, x, y)
    out = d.groupBy(*keys).agg(
        F.count("*").alias("n"), pearson_from_moments(F.col(y), F.col(x)).alias("r")
    )
    return out.withColumn("p_value", correlation_p_value(F.col("r"), F.col("n")))


def spearman_test(
    df: DataFrame,
    x: str = "renewable_pct",
    y: str = "implied_wholesale_price_proxy",
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Rank correlation (ties get the mean rank) with its p-value per group."""
    d = _complete(df, x, y).select(*keys, x, y)
    ranked = average_ranks(average_ranks(d, keys, x, "_rx"), keys, y, "_ry")
    out = ranked.groupBy(*keys).agg(
        F.count("*").alias("n"), pearson_from_moments(F.col("_ry"), F.col("_rx")).alias("rho")
    )
    return out.withColumn("p_value", correlation_p_value(F.col("rho"), F.col("n")))


def grouped_correlation(
    df: DataFrame,
    by: str,
    x: str = "renewable_pct",
    y: str = "implied_wholesale_price_proxy",
    min_rows: int = 0,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Correlation within each value of ``by`` per group; ``n`` counts all of
    its rows and groups with fewer than ``min_rows`` are dropped."""
    out = df.groupBy(*keys, by).agg(
        F.count("*").alias("n"), pearson_from_moments(F.col(y), F.col(x)).alias("r")
    )
    return out.where(F.col("n") >= min_rows)


def correlation_by_year(df: DataFrame, years=(2018, 2024), min_rows: int = 7) -> DataFrame:
    d = df.where(F.col("year").between(*years))
    return grouped_correlation(d, "year", min_rows=min_rows)


def correlation_by_season(df: DataFrame) -> DataFrame:
    return grouped_correlation(df, "season")


# ---------------------------------------------------------------------------
# Least squares with heteroskedasticity-robust (HC1) errors


def ols_simple_hc1(
    df: DataFrame, y: str, x: str, keys: Sequence[str] = KEYS
) -> DataFrame:
    """One-regressor OLS per group with HC1 standard errors.

    Pass 1 aggregates centred moments; pass 2 joins the fit back and sums the
    squared residuals weighted by the centred regressor.  With centred x the
    HC1 covariance of (mean, slope) is diagonal in X'X, and the intercept's
    variance follows from a = mean_y - slope * mean_x.  Groups with n <= 2 or
    a constant regressor give no rows.  p-values use the normal distribution.
    """
    d = _complete(df, x, y).select(*keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    yy, xx = F.col("_y"), F.col("_x")
    fit = (
        d.groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(xx).alias("_xbar"),
            F.avg(yy).alias("_ybar"),
            F.regr_sxx(yy, xx).alias("_sxx"),
            F.regr_sxy(yy, xx).alias("_sxy"),
            F.regr_syy(yy, xx).alias("_syy"),
        )
        .where((F.col("n") > 2) & varies(F.col("_sxx"), F.col("n"), F.col("_xbar")))
        .withColumn("_b", F.col("_sxy") / F.col("_sxx"))
        .withColumn("_a", F.col("_ybar") - F.col("_b") * F.col("_xbar"))
    )
    e = yy - (F.col("_a") + F.col("_b") * xx)
    xc = xx - F.col("_xbar")
    meat = d.join(fit.select(*keys, "_a", "_b", "_xbar"), list(keys), "inner").groupBy(*keys).agg(
        F.sum(e * e).alias("_m00"), F.sum(e * e * xc).alias("_m01"), F.sum(e * e * xc * xc).alias("_m11")
    )
    j = fit.join(meat, list(keys), "inner")
    n, sxx, xbar = F.col("n").cast("double"), F.col("_sxx"), F.col("_xbar")
    c = n / (n - 2)
    v00 = c * F.col("_m00") / (n * n)
    v01 = c * F.col("_m01") / (n * sxx)
    v11 = c * F.col("_m11") / (sxx * sxx)
    var_a = v00 - 2 * xbar * v01 + xbar * xbar * v11
    ssr = F.col("_syy") - F.col("_b") * F.col("_sxy")
    r2 = F.when(F.col("_syy") > 0, F.lit(1.0) - ssr / F.col("_syy"))
    terms = F.array(
        F.struct(F.lit("const").alias("term"), F.col("_a").alias("coef"), F.sqrt(var_a).alias("se")),
        F.struct(F.lit(x).alias("term"), F.col("_b").alias("coef"), F.sqrt(v11).alias("se")),
    )
    out = j.select(*keys, "n", r2.alias("r2"), F.inline(terms))
    z = F.try_divide(F.col("coef"), F.col("se"))
    return out.select(
        *keys,
        "term",
        "coef",
        "se",
        z.alias("z"),
        normal_two_sided_p(z).alias("p_value"),
        "r2",
        "n",
    )


def _cross_products(names: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(names, 2))


def _solve_groups(keys: Sequence[str], names: Sequence[str]):
    """mapInPandas body: per group, solve X'X b = X'y from the sums."""
    pairs = _cross_products(names)
    k = len(names)

    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                xtx = np.zeros((k, k))
                for (a, b) in pairs:
                    i, j = names.index(a), names.index(b)
                    xtx[i, j] = xtx[j, i] = r[f"s_{a}_{b}"]
                xty = np.array([r[f"s_{a}_y"] for a in names])
                n = int(r["n"])
                scale = np.sqrt(np.diag(xtx))
                ok = n > k and np.all(scale > 0)
                if ok:
                    xs = xtx / np.outer(scale, scale)
                    ok = np.linalg.matrix_rank(xs, tol=1e-10) == k
                coef = np.full(k, np.nan)
                if ok:
                    coef = np.linalg.solve(xs, xty / scale) / scale
                rows.append([*(r[c] for c in keys), ok, *coef])
            yield pd.DataFrame(rows, columns=[*keys, "ok", *[f"b_{a}" for a in names]])

    return run


def _robust_groups(keys: Sequence[str], names: Sequence[str]):
    """mapInPandas body: per group, the HC1 covariance
    n / (n - k) * inv(X'X) meat inv(X'X) and its diagonal."""
    pairs = _cross_products(names)
    k = len(names)

    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                xtx = np.zeros((k, k))
                meat = np.zeros((k, k))
                for (a, b) in pairs:
                    i, j = names.index(a), names.index(b)
                    xtx[i, j] = xtx[j, i] = r[f"s_{a}_{b}"]
                    meat[i, j] = meat[j, i] = r[f"m_{a}_{b}"]
                n = float(r["n"])
                inv = np.linalg.pinv(xtx)
                cov = n / (n - k) * inv @ meat @ inv
                se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
                rows.append([*(r[c] for c in keys), *se])
            yield pd.DataFrame(rows, columns=[*keys, *[f"se_{a}" for a in names]])

    return run


def ols_hc1(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    keys: Sequence[str] = KEYS,
    zero_tol: float = 1e-6,
) -> DataFrame:
    """Multiple OLS per group with an intercept and HC1 errors.

    Pass 1 sums X'X and X'y per group in Spark; NumPy solves each group's
    k x k system.  Pass 2 joins the coefficients back and sums the robust
    meat e^2 x x'; NumPy forms the sandwich.  Coefficients with
    |coef| < ``zero_tol`` are reported as 0.  Groups with n <= k or a
    rank-deficient design give no rows.
    """
    names = ["const", *xs]
    d = df.dropna(subset=[y, *xs]).select(
        *keys,
        F.lit(1.0).alias("const"),
        *[F.col(c).cast("double").alias(c) for c in xs],
        F.col(y).cast("double").alias("_y"),
    )
    pairs = _cross_products(names)
    sums = d.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in pairs],
        *[F.sum(F.col(a) * F.col("_y")).alias(f"s_{a}_y") for a in names],
        F.sum("_y").alias("_sy"),
        F.sum(F.col("_y") * F.col("_y")).alias("_syy"),
    )
    key_types = {f.name: f.dataType.simpleString() for f in d.schema.fields if f.name in keys}
    coef_schema = ", ".join(
        [f"{c} {key_types[c]}" for c in keys] + ["ok boolean"] + [f"b_{a} double" for a in names]
    )
    coefs = sums.mapInPandas(_solve_groups(keys, names), coef_schema).where("ok").drop("ok")
    pred = sum((F.col(f"b_{a}") * F.col(a) for a in names), F.lit(0.0))
    resid = d.join(coefs, list(keys), "inner").withColumn("_e", F.col("_y") - pred)
    e2 = F.col("_e") * F.col("_e")
    meat = resid.groupBy(*keys).agg(
        *[F.sum(e2 * F.col(a) * F.col(b)).alias(f"m_{a}_{b}") for a, b in pairs],
        F.sum(e2).alias("_sse"),
    )
    both = sums.join(meat, list(keys), "inner")
    se_schema = ", ".join([f"{c} {key_types[c]}" for c in keys] + [f"se_{a} double" for a in names])
    ses = both.mapInPandas(_robust_groups(keys, names), se_schema)
    stats = both.select(
        *keys,
        "n",
        "_sse",
        (F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("n")).alias("_tss"),
    )
    j = coefs.join(ses, list(keys), "inner").join(stats, list(keys), "inner")
    r2 = F.when(F.col("_tss") > 0, F.lit(1.0) - F.col("_sse") / F.col("_tss"))
    terms = F.array(
        *[
            F.struct(
                F.lit(a if a != "const" else "const").alias("term"),
                F.col(f"b_{a}").alias("coef"),
                F.col(f"se_{a}").alias("se"),
            )
            for a in names
        ]
    )
    out = j.select(*keys, "n", r2.alias("r2"), F.inline(terms))
    coef = F.when(F.abs(F.col("coef")) < zero_tol, F.lit(0.0)).otherwise(F.col("coef"))
    z = F.try_divide(F.col("coef"), F.col("se"))
    p = normal_two_sided_p(z)
    return out.select(
        *keys,
        "term",
        coef.alias("coef"),
        "se",
        z.alias("z"),
        p.alias("p_value"),
        (p < 0.05).alias("significant"),
        "r2",
        "n",
    )


MULTIPLE_REGRESSORS = ("renewable_pct", "henry_hub_price", "summer", "winter", "time_trend")


def ols_multiple_hc1(features: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Price proxy on share, gas price, season dummies and trend."""
    return ols_hc1(features, "implied_wholesale_price_proxy", MULTIPLE_REGRESSORS, keys)


#: Normal quantile of a two-sided 95 % interval.
Z95 = 1.959963984540054


def _diagnostic_groups(keys: Sequence[str], names: Sequence[str]):
    """mapInPandas body: condition number of X'X, the robust Wald F of all
    slopes, and each coefficient with its 95 % interval from the HC1 covariance."""
    pairs = _cross_products(names)
    k = len(names)

    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                xtx = np.zeros((k, k))
                meat = np.zeros((k, k))
                for (a, b) in pairs:
                    i, j = names.index(a), names.index(b)
                    xtx[i, j] = xtx[j, i] = r[f"s_{a}_{b}"]
                    meat[i, j] = meat[j, i] = r[f"m_{a}_{b}"]
                n = float(r["n"])
                eig = np.linalg.eigvalsh(xtx)
                cond = float(np.sqrt(eig.max() / eig.min())) if eig.min() > 0 else float("inf")
                inv = np.linalg.pinv(xtx)
                cov = n / (n - k) * inv @ meat @ inv
                b = np.array([r[f"b_{a}"] for a in names])
                try:
                    wald = float(b[1:] @ np.linalg.solve(cov[1:, 1:], b[1:])) / (k - 1)
                except np.linalg.LinAlgError:
                    wald = float("nan")
                reach = Z95 * np.sqrt(np.clip(np.diag(cov), 0, None))
                spans = [dict(zip(("name", "coefficient", "lower", "upper"), x)) for x in zip(names, b, b - reach, b + reach)]
                rows.append([*(r[c] for c in keys), cond, wald, spans])
            yield pd.DataFrame(rows, columns=[*keys, "condition_number", "f_robust", "coefficients"])

    return run


def ols_diagnostics(features: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Regression summary per market for the multiple model: adjusted R2,
    robust F, log-likelihood, AIC, BIC, Durbin-Watson (residuals in month
    order), residual skew, kurtosis, Jarque-Bera and omnibus (D'Agostino K^2)
    tests, the condition number of X'X, and each coefficient with its robust
    95 % interval.  Where the regressors fit the response exactly (``exact_fit``),
    residuals are rounding noise, and all that rests on them is NULL.

    Two passes over the rows: cross-product sums (solved per group in NumPy),
    then one residual pass for every residual statistic and the robust meat.
    """
    y = "implied_wholesale_price_proxy"
    xs = list(MULTIPLE_REGRESSORS)
    names = ["const", *xs]
    k = len(names)
    pairs = _cross_products(names)
    d = features.dropna(subset=[y, *xs]).select(
        *keys,
        "year",
        "month",
        F.lit(1.0).alias("const"),
        *[F.col(c).cast("double").alias(c) for c in xs],
        F.col(y).cast("double").alias("_y"),
    )
    sums = d.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in pairs],
        *[F.sum(F.col(a) * F.col("_y")).alias(f"s_{a}_y") for a in names],
    )
    key_types = {f.name: f.dataType.simpleString() for f in d.schema.fields if f.name in keys}
    coef_schema = ", ".join([f"{c} {key_types[c]}" for c in keys] + ["ok boolean"] + [f"b_{a} double" for a in names])
    coefs = sums.mapInPandas(_solve_groups(keys, names), coef_schema).where("ok").drop("ok")
    pred = sum((F.col(f"b_{a}") * F.col(a) for a in names), F.lit(0.0))
    resid = d.join(coefs, list(keys), "inner").withColumn("_e", F.col("_y") - pred)
    order = Window.partitionBy(*keys).orderBy("year", "month")
    resid = resid.withColumn("_de", F.col("_e") - F.lag("_e").over(order))
    e2 = F.col("_e") * F.col("_e")
    agg = resid.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum(e2).alias("sse"),
        F.sum(F.col("_de") * F.col("_de")).alias("_dd"),
        F.skewness("_e").alias("skew"),
        (F.kurtosis("_e") + 3.0).alias("kurtosis"),
        F.var_pop("_y").alias("_vy"),
        F.avg("_y").alias("_my"),
        *[F.first(f"b_{a}").alias(f"b_{a}") for a in names],
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in pairs],
        *[F.sum(e2 * F.col(a) * F.col(b)).alias(f"m_{a}_{b}") for a, b in pairs],
    )
    extra_schema = ", ".join([f"{c} {key_types[c]}" for c in keys] + ["condition_number double", "f_robust double", "coefficients array<struct<name string, coefficient double, lower double, upper double>>"])
    extra = agg.mapInPandas(_diagnostic_groups(keys, names), extra_schema)
    n = F.col("n").cast("double")
    sse = F.col("sse")
    tss = F.col("_vy") * n
    r2 = F.when(tss > 0, F.lit(1.0) - sse / tss)
    llf = -n / 2.0 * (F.log(F.lit(2.0 * np.pi)) + F.log(sse / n) + 1.0)
    jb = n / 6.0 * (F.col("skew") * F.col("skew") + (F.col("kurtosis") - 3.0) ** 2 / 4.0)
    k2, k2_p = omnibus_normality(F.col("skew"), F.col("kurtosis"), F.col("n"))
    exact = F.coalesce(sse <= 1e-18 * (tss + n * F.col("_my") ** 2), F.lit(False))
    noise = {
        "f_robust": F.col("f_robust"),
        "log_likelihood": llf,
        "aic": -2.0 * llf + 2.0 * k,
        "bic": -2.0 * llf + F.log(n) * k,
        "durbin_watson": F.try_divide(F.col("_dd"), sse),
        "skew": F.col("skew"),
        "kurtosis": F.col("kurtosis"),
        "jarque_bera": jb,
        "jarque_bera_p": F.exp(-jb / 2.0),
        "omnibus": k2,
        "omnibus_p": k2_p,
    }
    return agg.join(extra, list(keys), "inner").select(
        *keys,
        "n",
        F.lit(k).alias("k"),
        exact.alias("exact_fit"),
        r2.alias("r2"),
        (F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - k)).alias("adj_r2"),
        *[F.when(~exact, c).alias(name) for name, c in noise.items()],
        "condition_number",
        "coefficients",
    )
