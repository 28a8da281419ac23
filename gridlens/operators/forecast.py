"""Seasonal forecasting of monthly renewable share per market.

Additive trend-and-season exponential smoothing (Holt-Winters, undamped,
period 12).  The recurrence is sequential in time, so the parallelism is
across series: Spark groups the monthly rows by market and each series (a
few hundred points at most) runs in NumPy inside ``applyInPandas``.

Two modes:

* fixed parameters with the classical start (level = mean of the first
  season, trend from the first two seasons, seasonals = first season minus
  the level);
* optimised parameters: a bounded descent over (alpha, beta <= alpha,
  gamma <= 1 - alpha) from the best points of a coarse grid, with the initial
  state solved by least squares at every point, since the fitted values are linear in it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = 12
HORIZON = 72
CUTOFF = dt.date(2022, 12, 1)
FIXED_PARAMS = (0.5, 0.1, 0.3)

# ---------------------------------------------------------------------------
# NumPy core (one series)


def hw_initial_state(y: np.ndarray, m: int = PERIOD):
    """Classical start from the first two seasons."""
    l0 = y[:m].mean()
    b0 = (y[m : 2 * m].mean() - l0) / m
    s0 = y[:m] - l0
    return l0, b0, s0


def hw_run(y: np.ndarray, alpha: float, beta: float, gamma: float, l0, b0, s0, m: int = PERIOD):
    """Fitted values and final state of the additive recurrence.

    ``s0`` holds s(1-m) .. s(0).  Returns (fitted, level, trend, seasonals)
    where seasonals holds the last m seasonal terms s(n-m+1) .. s(n).
    """
    n = len(y)
    seas = list(s0)
    level, trend = l0, b0
    fitted = np.empty(n)
    for t in range(n):
        s_old = seas[t]
        fitted[t] = level + trend + s_old
        new_level = alpha * (y[t] - s_old) + (1 - alpha) * (level + trend)
        new_trend = beta * (new_level - level) + (1 - beta) * trend
        seas.append(gamma * (y[t] - level - trend) + (1 - gamma) * s_old)
        level, trend = new_level, new_trend
    return fitted, level, trend, np.array(seas[-m:])


def hw_forecast(level: float, trend: float, seasonals: np.ndarray, horizon: int, m: int = PERIOD):
    h = np.arange(1, horizon + 1)
    return level + h * trend + seasonals[(h - 1) % m]


def _linear_paths(y: np.ndarray, params: np.ndarray, m: int):
    """For each parameter row, fitted = A @ theta + c with theta the initial
    state (l0, b0, s(1-m) .. s(0)); returns A (P, n, m+2) and c (P, n)."""
    P = params.shape[0]
    n = len(y)
    d = m + 2
    alpha = params[:, 0][:, None]
    beta = params[:, 1][:, None]
    gamma = params[:, 2][:, None]
    # State as affine functions of theta: coefficient rows of width d + 1
    # (last column is the constant part).
    level = np.zeros((P, d + 1))
    level[:, 0] = 1.0
    trend = np.zeros((P, d + 1))
    trend[:, 1] = 1.0
    seas = []
    for j in range(m):
        s = np.zeros((P, d + 1))
        s[:, 2 + j] = 1.0
        seas.append(s)
    A = np.empty((P, n, d))
    c = np.empty((P, n))
    for t in range(n):
        s_old = seas[t]
        f = level + trend + s_old
        A[:, t, :] = f[:, :d]
        c[:, t] = f[:, d]
        yt = np.zeros((1, d + 1))
        yt[0, d] = y[t]
        new_level = alpha * (yt - s_old) + (1 - alpha) * (level + trend)
        new_trend = beta * (new_level - level) + (1 - beta) * trend
        seas.append(gamma * (yt - level - trend) + (1 - gamma) * s_old)
        level, trend = new_level, new_trend
    return A, c


def _params(cube: np.ndarray) -> np.ndarray:
    """Points of the unit cube as (alpha, beta <= alpha, gamma <= 1 - alpha)."""
    return np.stack([cube[:, 0], cube[:, 1] * cube[:, 0], cube[:, 2] * (1 - cube[:, 0])], axis=1)


def _descend(y: np.ndarray, start: np.ndarray, m: int, steps: int = 60, tolerance: float = 1e-10):
    """Damped Gauss-Newton steps within the unit cube, the initial state solved anew at each point."""

    def residuals(cube: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        A, c = _linear_paths(y, _params(cube), m)
        theta = np.einsum("pdn,pn->pd", np.linalg.pinv(A), y[None, :] - c)
        return y[None, :] - c - np.einsum("pnd,pd->pn", A, theta), theta

    width = 1e-5
    at, damping = np.clip(start, 0, 1), 1e-3 * 10.0 ** np.arange(-3, 7, 2)
    (r,), (theta,) = residuals(at[None, :])
    for _ in range(steps):
        side = np.where(at > 0.5, -width, width)
        moved, _ = residuals(at[None, :] + np.diag(side))
        slope = ((moved - r) / side[:, None]).T
        pull = slope.T @ r
        # A parameter at its bound that is drawn beyond it stays there.
        free = ~(((at <= 0) & (pull > 0)) | ((at >= 1) & (pull < 0)))
        if not free.any():
            break
        square, scale = slope[:, free].T @ slope[:, free], max(float((slope**2).sum()), 1e-300)
        trials = np.repeat(at[None, :], len(damping), axis=0)
        for trial, d in zip(trials, damping):
            trial[free] -= np.linalg.solve(square + d * scale * np.eye(free.sum()), pull[free])
        trials = np.clip(trials, 0, 1)
        tried, states = residuals(trials)
        errors = (tried**2).sum(axis=1)
        i, before = int(np.argmin(errors)), float(r @ r)
        if not errors[i] < before:
            break
        at, r, theta = trials[i], tried[i], states[i]
        if before - errors[i] <= tolerance * before:
            break
    return _params(at[None, :])[0], theta, float(r @ r)


def hw_optimise(y: np.ndarray, m: int = PERIOD, steps: int = 6, starts: int = 3):
    """Parameters and initial state minimising the squared one-step error.

    A coarse grid gives the best few starting points; from each, a bounded descent
    finds the nearest minimum.
    """
    axis = (np.arange(steps) + 0.5) / steps
    cube = np.stack(np.meshgrid(axis, axis, axis, indexing="ij"), axis=-1).reshape(-1, 3)
    A, c = _linear_paths(y, _params(cube), m)
    theta = np.einsum("pdn,pn->pd", np.linalg.pinv(A), y[None, :] - c)
    sse = ((y[None, :] - c - np.einsum("pnd,pd->pn", A, theta)) ** 2).sum(axis=1)
    return min((_descend(y, cube[i], m) for i in np.argsort(sse)[:starts]), key=lambda found: found[2])


# ---------------------------------------------------------------------------
# Spark jobs


def series_split(share: DataFrame, cutoff: dt.date = CUTOFF, min_months: int = 2 * PERIOD) -> DataFrame:
    """Label monthly rows train/test around ``cutoff`` and flag usable series:
    one unbroken run of months, no NULL value and at least ``min_months``."""
    stats = share.groupBy("market_id").agg(
        F.count("*").alias("_n"),
        F.min("month_date").alias("_first"),
        F.max("month_date").alias("_last"),
        F.count_if(F.col("renewable_pct").isNull()).alias("_nulls"),
    )
    span = F.months_between(F.col("_last"), F.col("_first")) + 1
    ok = (F.col("_nulls") == 0) & (F.col("_n") >= min_months) & (span == F.col("_n"))
    j = share.join(stats.withColumn("series_ok", ok), "market_id", "inner")
    return j.select(
        "market_id",
        "month_date",
        "renewable_pct",
        F.when(F.col("month_date") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")).alias("part"),
        "series_ok",
    )


def _month_dates(last: dt.date, horizon: int) -> list[dt.date]:
    out = []
    y, m = last.year, last.month
    for _ in range(horizon):
        m += 1
        if m > 12:
            y, m = y + 1, 1
        out.append(dt.date(y, m, 1))
    return out


def _as_date(v) -> dt.date:
    return pd.Timestamp(v).date()


_CURVE_SCHEMA = "market_id long, month_date date, kind string, value double"


def holt_winters_fixed(
    split: DataFrame,
    params: Sequence[float] = FIXED_PARAMS,
    horizon: int = HORIZON,
    m: int = PERIOD,
) -> DataFrame:
    """Fitted values and a ``horizon``-month forecast per usable series."""
    alpha, beta, gamma = params

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_date")
        y = pdf["renewable_pct"].to_numpy(dtype=float)
        mid = pdf["market_id"].iloc[0]
        l0, b0, s0 = hw_initial_state(y, m)
        fitted, level, trend, seas = hw_run(y, alpha, beta, gamma, l0, b0, s0, m)
        fc = hw_forecast(level, trend, seas, horizon, m)
        dates = [_as_date(v) for v in pdf["month_date"]]
        future = _month_dates(dates[-1], horizon)
        return pd.DataFrame(
            {
                "market_id": mid,
                "month_date": dates + future,
                "kind": ["fitted"] * len(y) + ["forecast"] * horizon,
                "value": np.concatenate([fitted, fc]),
            }
        )

    d = split.where("series_ok").select("market_id", "month_date", "renewable_pct")
    return d.groupBy("market_id").applyInPandas(fit, _CURVE_SCHEMA)


_HOLDOUT_SCHEMA = "market_id long, n_train long, n_test long, rmse double"


def _holdout(split: DataFrame, fitter, m: int) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_date")
        train = pdf[pdf["part"] == "train"]["renewable_pct"].to_numpy(dtype=float)
        test = pdf[pdf["part"] == "test"]["renewable_pct"].to_numpy(dtype=float)
        if len(train) < 2 * m or len(test) == 0:
            return pd.DataFrame(columns=["market_id", "n_train", "n_test", "rmse"])
        level, trend, seas = fitter(train)
        fc = hw_forecast(level, trend, seas, len(test), m)
        rmse = float(np.sqrt(np.mean((test - fc) ** 2)))
        return pd.DataFrame(
            {"market_id": [pdf["market_id"].iloc[0]], "n_train": [len(train)], "n_test": [len(test)], "rmse": [rmse]}
        )

    d = split.where("series_ok").select("market_id", "month_date", "renewable_pct", "part")
    return d.groupBy("market_id").applyInPandas(run, _HOLDOUT_SCHEMA)


def forecast_holdout_fixed(split: DataFrame, params: Sequence[float] = FIXED_PARAMS, m: int = PERIOD) -> DataFrame:
    """Fit on the training months, forecast every test month from that one
    origin and report the RMSE."""
    alpha, beta, gamma = params

    def fitter(y):
        l0, b0, s0 = hw_initial_state(y, m)
        _, level, trend, seas = hw_run(y, alpha, beta, gamma, l0, b0, s0, m)
        return level, trend, seas

    return _holdout(split, fitter, m)


def _optimised_fitter(m: int):
    def fitter(y):
        (alpha, beta, gamma), theta, _ = hw_optimise(y, m)
        _, level, trend, seas = hw_run(y, alpha, beta, gamma, theta[0], theta[1], theta[2:], m)
        return level, trend, seas

    return fitter


_FIT_SCHEMA = (
    "market_id long, n long, alpha double, beta double, gamma double, "
    "initial_level double, initial_trend double, initial_seasonals array<double>, sse double, aic double, bic double"
)


def holt_winters_fit(split: DataFrame, m: int = PERIOD) -> DataFrame:
    """Optimised parameters, initial state, SSE, AIC and BIC per series.

    The seasonals are those of the ``m`` months before the first one, oldest first.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_date")
        y = pdf["renewable_pct"].to_numpy(dtype=float)
        (alpha, beta, gamma), theta, sse = hw_optimise(y, m)
        n = len(y)
        k = m + 4
        ll = n * np.log(max(sse, 1e-300) / n)
        return pd.DataFrame(
            {
                "market_id": [pdf["market_id"].iloc[0]],
                "n": [n],
                "alpha": [alpha],
                "beta": [beta],
                "gamma": [gamma],
                "initial_level": [theta[0]],
                "initial_trend": [theta[1]],
                "initial_seasonals": [theta[2:]],
                "sse": [sse],
                "aic": [ll + 2 * k],
                "bic": [ll + k * np.log(n)],
            }
        )

    d = split.where("series_ok").select("market_id", "month_date", "renewable_pct")
    return d.groupBy("market_id").applyInPandas(run, _FIT_SCHEMA)


def forecast_holdout(split: DataFrame, m: int = PERIOD) -> DataFrame:
    """Holdout RMSE of the optimised model."""
    return _holdout(split, _optimised_fitter(m), m)


def holt_winters_optimised(split: DataFrame, horizon: int = HORIZON, m: int = PERIOD) -> DataFrame:
    """Fitted values and forecast of the optimised model."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_date")
        y = pdf["renewable_pct"].to_numpy(dtype=float)
        (alpha, beta, gamma), theta, _ = hw_optimise(y, m)
        fitted, level, trend, seas = hw_run(y, alpha, beta, gamma, theta[0], theta[1], theta[2:], m)
        fc = hw_forecast(level, trend, seas, horizon, m)
        dates = [_as_date(v) for v in pdf["month_date"]]
        return pd.DataFrame(
            {
                "market_id": pdf["market_id"].iloc[0],
                "month_date": dates + _month_dates(dates[-1], horizon),
                "kind": ["fitted"] * len(y) + ["forecast"] * horizon,
                "value": np.concatenate([fitted, fc]),
            }
        )

    d = split.where("series_ok").select("market_id", "month_date", "renewable_pct")
    return d.groupBy("market_id").applyInPandas(fit, _CURVE_SCHEMA)


def forecast_with_band(
    curve: DataFrame, holdout: DataFrame, z: float = 1.96, bounds: Sequence[float] = (0.0, 100.0)
) -> DataFrame:
    """Forecast rows with a constant band of ``z`` holdout RMSEs; only the
    lower bound is floored and only the upper is capped.  The band is not a
    prediction interval."""
    lo, hi = bounds
    f = curve.where(F.col("kind") == "forecast").join(holdout.select("market_id", "rmse"), "market_id", "inner")
    v = F.col("value")
    return f.select(
        "market_id",
        F.col("month_date").alias("date"),
        v.alias("forecast_pct"),
        F.greatest(F.lit(lo), v - F.lit(z) * F.col("rmse")).alias("lower_ci"),
        F.least(F.lit(hi), v + F.lit(z) * F.col("rmse")).alias("upper_ci"),
    )


def forecast_share_crossing(forecast: DataFrame, threshold: float = 50.0) -> DataFrame:
    """First forecast month reaching ``threshold`` and the highest forecast."""
    v = F.col("forecast_pct")
    return forecast.groupBy("market_id").agg(
        F.coalesce(F.bool_or(v >= threshold), F.lit(False)).alias("crossed"),
        F.min(F.when(v >= threshold, F.col("date"))).alias("first_date"),
        F.max(v).alias("max_forecast_pct"),
    )


def forecast_error_by_horizon(split: DataFrame, params: Sequence[float] = FIXED_PARAMS, longest: int = 24, m: int = PERIOD) -> DataFrame:
    """Errors of forecasts from every possible month, by months ahead, beside those of repeating the last known year.

    A forecast starts from each month that has two years up to it, with the smoothing run on those months alone.
    """

    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("month_date")["renewable_pct"].to_numpy(dtype=float)
        rows = []
        for known in range(2 * m, len(y)):
            past, ahead = y[:known], y[known : known + longest]
            _, level, trend, seasonals = hw_run(past, *params, *hw_initial_state(past, m), m)
            months = np.arange(len(ahead))
            rows.append(np.stack([months + 1, ahead, hw_forecast(level, trend, seasonals, len(ahead), m), past[known - m + months % m]], axis=1))
        made = pd.DataFrame(np.concatenate(rows) if rows else np.zeros((0, 4)), columns=["horizon", "actual", "forecast", "naive"])
        errors = made[["forecast", "naive"]].sub(made["actual"], axis=0)
        percent = 100 * errors.abs().div(made["actual"].where(made["actual"] != 0), axis=0)
        by = made["horizon"].astype("int32")
        rmse, mape = np.sqrt((errors**2).groupby(by).mean()), percent.groupby(by).mean()
        out = pd.DataFrame({"n_forecasts": by.groupby(by).size(), "rmse": rmse["forecast"], "mape_pct": mape["forecast"], "naive_rmse": rmse["naive"], "naive_mape_pct": mape["naive"]})
        out = out.rename_axis("horizon").reset_index()
        out.insert(0, "market_id", pdf["market_id"].iloc[0])
        return out

    schema = "market_id long, horizon int, n_forecasts long, rmse double, mape_pct double, naive_rmse double, naive_mape_pct double"
    d = split.where("series_ok").select("market_id", "month_date", "renewable_pct")
    return d.groupBy("market_id").applyInPandas(judge, schema)
