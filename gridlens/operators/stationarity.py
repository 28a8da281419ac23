"""Whether a monthly series keeps a stable level (augmented Dickey-Fuller test)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Critical value at 5 percent for a regression with a constant.
CRITICAL = -2.86


def dickey_fuller(x: np.ndarray, lags: int = 12) -> tuple[int, float | None]:
    """Months used and the t statistic of x(t-1), None if the regression has no unique solution or fits exactly."""
    change = np.diff(x)
    n = len(change) - lags
    if n <= lags + 2:
        return n, None
    x = x - x.mean()  # a constant changes nothing, so large levels cost no precision
    earlier = [change[lags - k : len(change) - k] for k in range(1, lags + 1)]
    design, target = np.stack([x[lags:-1], np.ones(n), *earlier], axis=1), change[lags:]
    scale = np.linalg.norm(design, axis=0)
    if not scale.all() or np.linalg.matrix_rank(design / scale, tol=1e-9) < design.shape[1]:
        return n, None
    inverse = np.linalg.pinv(design / scale)
    fitted = inverse @ target
    left = target - design / scale @ fitted
    if left @ left <= 1e-20 * (target @ target):
        return n, None
    variance = left @ left / (n - design.shape[1])
    return n, float(fitted[0] / np.sqrt(variance * (inverse[0] @ inverse[0])))


def stationarity_test(split: DataFrame, lags: int = 12, critical: float = CRITICAL) -> DataFrame:
    """Test each market's renewable share, and its change from a year earlier.

    Series with no more months than the regression has terms give no row.  A market's series has a few hundred months at most.
    """

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        share = pdf.sort_values("month_date")["renewable_pct"].to_numpy(dtype=float)
        rows = []
        for series, x in (("level", share), ("yearly_change", share[12:] - share[:-12])):
            n, statistic = dickey_fuller(x, lags)
            if n > lags + 2:
                rows.append((pdf["market_id"].iloc[0], series, n, statistic, None if statistic is None else statistic < critical))
        return pd.DataFrame(rows, columns=["market_id", "series", "n_obs", "statistic", "stationary"])

    d = split.where("series_ok").select("market_id", "month_date", "renewable_pct")
    return d.groupBy("market_id").applyInPandas(test, "market_id long, series string, n_obs long, statistic double, stationary boolean")
