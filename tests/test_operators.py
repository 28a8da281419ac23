"""Operators on small hand-built inputs, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import adequacy, events, forecast, ingest, loadstats, mix, netload, quality, stats

D = dt.datetime


def _gen(spark, rows):
    """rows: (market_id, year, month, fuel_type, generation_mwh)"""
    df = spark.createDataFrame(rows, "market_id long, year int, month int, fuel_type string, generation_mwh double")
    return df.withColumn("date", F.make_date("year", "month", F.lit(1))).withColumn("pct_of_total_monthly", F.lit(0.0))


def _system(spark, rows):
    """rows: (market_id, datetime, load_mw)"""
    df = spark.createDataFrame(rows, "market_id long, datetime timestamp_ntz, load_mw double")
    t = F.col("datetime")
    return df.select(
        "market_id",
        "datetime",
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        F.lit("TOTAL").alias("zone"),
        "load_mw",
    )


def test_generation_cleaning_example(spark):
    months = [f"{m}_{y}" for y in range(2015, 2025) for m in ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")]
    base = {c: None for c in months}

    def row(desc, jan, feb, release="2025-03-01", units="thousand megawatthours"):
        r = dict(base, jan_2020=jan, feb_2020=feb)
        return (f"r{release}", dt.date.fromisoformat(release), desc, units, None, *[r[c] for c in months])

    rows = [
        row("Texas : wind", "1,200", "900"),
        row('"Texas : coal"', "700", "NM"),
        row("Texas : biomass", "60", "100"),
        row("Texas : other", "40", "-5"),
        row("Texas : all utility-scale solar", "300", "--"),
        row("Elsewhere : wind", "999", "999"),
        row("Texas : wind", "5", "5", release="2024-01-01"),
        row("Texas : biomass", "60", "100"),
    ]
    schema = "report_file string, release_date date, description string, units string, source_key string, " + ", ".join(
        f"{c} string" for c in months
    )
    reports = spark.createDataFrame(rows, schema)
    markets = spark.createDataFrame([(7, "TX", "Texas Pool", "Texas", None, None)], "market_id long, market_code string, market_name string, region_label string, hub_code string, timezone string")
    got = {
        (r["month"], r["fuel_type"]): (r["generation_mwh"], r["pct_of_total_monthly"])
        for r in ingest.clean_generation(reports, markets).collect()
    }
    assert got == {
        (1, "wind"): (1_200_000.0, 60.0),
        (1, "coal"): (700_000.0, 35.0),
        (1, "other"): (100_000.0, 5.0),
        (2, "wind"): (900_000.0, 90.0),
        (2, "other"): (100_000.0, 10.0),
    }


def test_load_merge_keeps_latest_delivery(spark):
    t1, t2 = D(2020, 1, 1), D(2020, 6, 1)
    rows = [
        (1, "l/m/native_load_2019.xlsx", t1, 2, "Hour_End", "01/01/2019 01:00", "TOTAL", 10.0),
        (1, "l/m/native_load_2019.xlsx", t1, 2, "Hour_End", "01/01/2019 01:00", "TOTAL", 10.0),
        (1, "l/m/native_load_2019_rev1.xlsx", t2, 2, "Hour_End", "01/01/2019 01:00", "TOTAL", 11.0),
        (1, "l/m/native_load_2019.xlsx", t1, 3, "Hour_End", "01/01/2019 02:00", "TOTAL", 20.0),
        (1, "l/m/native_load_2019_rev1.xlsx", t2, 3, "Hour_End", "01/01/2019 02:00", "TOTAL", float("nan")),
        (1, "l/m/native_load_2019.xlsx", t1, 4, "Hour_End", "01/01/2019 03:00", "EAST", None),
        (1, "l/m/native_load_2019.xlsx", t1, 4, "Hour_End", "01/01/2019 03:00", "EAST", 5.0),
        (1, "l/m/native_load_2019.xlsx", t1, 5, "Hour_End", "bad", "TOTAL", 5.0),
        (1, "l/m/native_load_2013.xlsx", t1, 2, "Hour_End", "01/01/2013 01:00", "TOTAL", 1.0),
    ]
    readings = spark.createDataFrame(
        rows,
        "market_id long, source_file string, received_at timestamp, sheet_row int, time_header string, time_text string, zone_header string, load_mw double",
    )
    markets = spark.createDataFrame([(1, "M1")], "market_id long, market_code string")
    merged = {(r["sheet_row"], r["workbook"]): r["load_mw"] for r in ingest.merge_load_revisions(readings).collect()}
    assert merged[(2, "l/m/native_load_2019.xlsx")] == 11.0
    assert math.isnan(merged[(3, "l/m/native_load_2019.xlsx")])
    assert merged[(4, "l/m/native_load_2019.xlsx")] == 5.0
    assert len(merged) == 5
    cells = ingest.load_cells(readings, markets)
    reasons = {r["sheet_row"]: r["reason"] for r in cells.collect()}
    assert reasons == {2: None, 3: "bad_value", 4: None, 5: "bad_time"}
    load = ingest.clean_load(readings, markets).collect()
    assert sorted((r["zone"], r["load_mw"]) for r in load) == [("EAST", 5.0), ("TOTAL", 11.0)]
    total_only = ingest.clean_load(readings, markets, zones=("TOTAL",)).collect()
    assert [r["load_mw"] for r in total_only] == [11.0]


def test_rolling_mean_and_row_lag(spark):
    rows = [(1, 2020, m, "wind", 10.0) for m in range(1, 13) if m != 6] + [(1, 2021, m, "wind", 10.0) for m in (1, 2)]
    rows += [(1, y, m, "coal", 30.0) for y, m in [(2020, mm) for mm in range(1, 13) if mm != 6] + [(2021, 1), (2021, 2)]]
    m = mix.monthly_generation_mix(_gen(spark, rows)).where("fuel_type = 'wind'").orderBy("year", "month").collect()
    assert m[-1]["pct_share_prior_year"] == 25.0
    assert (m[-1]["year"], m[-1]["month"]) == (2021, 2)
    assert m[11]["pct_share_prior_year"] is None
    cal = {(r["year"], r["month"]): r["pct_share_prior_year"] for r in mix.generation_mix_calendar_yoy(mix.monthly_generation_mix(_gen(spark, rows))).where("fuel_type = 'wind'").collect()}
    assert cal[(2021, 2)] == 25.0 and cal[(2021, 1)] == 25.0 and cal[(2020, 7)] is None
    r = _gen(spark, [(1, 2020, 1, "wind", 10.0), (1, 2020, 1, "coal", 90.0), (1, 2020, 2, "wind", 20.0), (1, 2020, 2, "coal", 80.0), (1, 2020, 3, "wind", 60.0), (1, 2020, 3, "coal", 40.0)])
    roll = [x["rolling_12m_avg_pct"] for x in mix.monthly_generation_mix(r).where("fuel_type = 'wind'").orderBy("month").collect()]
    assert roll == [10.0, 15.0, 30.0]


def test_energy_to_avg_power_is_leap_aware(spark):
    g = _gen(spark, [(1, 2020, 2, "wind", 696.0), (1, 2021, 2, "wind", 672.0), (1, 2021, 3, "coal", 1.0)])
    got = {(r["year"], r["month"]): (r["avg_wind_mw"], r["avg_solar_mw"]) for r in mix.energy_to_avg_power(g).collect()}
    assert got == {(2020, 2): (1.0, 0.0), (2021, 2): (1.0, 0.0), (2021, 3): (0.0, 0.0)}


def test_event_window_boundaries(spark):
    hours = [D(2021, 2, 1) + dt.timedelta(hours=h) for h in range(28 * 24)]
    ev = _system(spark, [(1, t, 100.0) for t in hours])
    base = spark.createDataFrame([(1, h, 50.0) for h in range(23)], "market_id long, hour int, baseline_load_mw double")
    out = events.event_vs_baseline(ev, base)
    agg = out.agg(F.count("*").alias("n"), F.sum("outage_period_flag").alias("f"), F.count("demand_surge_mw").alias("s")).collect()[0]
    assert (agg["n"], agg["f"]) == (264, 203)
    assert agg["s"] == 264 - 11


def test_duck_depth_ignores_flat_renewables(spark):
    rows = [(1, D(2020, 7, d, h), 1000.0 + 50 * h + d) for d in range(1, 4) for h in range(24)]
    prof = netload.hourly_profile(_system(spark, rows))
    low = mix.energy_to_avg_power(_gen(spark, [(1, 2020, 7, "wind", 100.0)]))
    high = mix.energy_to_avg_power(_gen(spark, [(1, 2020, 7, "wind", 9e6), (1, 2020, 7, "solar", 3e6)]))
    d1 = netload.duck_curve(netload.net_load_monthly(prof, low)).select("duck_curve_depth_mw").first()[0]
    d2 = netload.duck_curve(netload.net_load_monthly(prof, high)).select("duck_curve_depth_mw").first()[0]
    assert abs(d1 - d2) < 1e-6
    none = netload.net_load_monthly(prof, low.where("false")).collect()
    assert all(r["net_load_mw"] == r["avg_load_mw"] for r in none)


def test_scarcity_and_quantile_examples(spark):
    t = [D(2020, 1, 1, h) for h in range(3)]
    sys_load = _system(spark, [(1, t[0], 100.0), (1, t[1], 90.0), (1, t[2], 89.9)])
    share = spark.createDataFrame([(1, 2020, 20.0)], "market_id long, year int, renewable_pct double")
    s = adequacy.scarcity_hours(sys_load, share).collect()[0]
    assert (s["scarcity_hours"], s["total_hours"], s["scarcity_hours_pct"]) == (2, 3, 66.67)
    q = _system(spark, [(1, D(2020, 1, 1, h), v) for h, v in enumerate([1.0, 2.0, 3.0, 10.0, float("nan")])])
    q = q.unionByName(_system(spark, [(2, D(2020, 1, 1), 5.0)]))
    got = {r["market_id"]: r["p10_load_mw"] for r in loadstats.load_quantile(q.where(~F.isnan("load_mw"))).collect()}
    assert abs(got[1] - 1.3) < 1e-12 and got[2] == 5.0


def test_exact_quantile_matches_numpy_with_ties(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(100, 10, 5000), 0)
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)], "g long, v double")
    for q in (0.0, 0.1, 0.5, 0.9, 1.0):
        got = {r["g"]: r["x"] for r in loadstats.exact_quantile(df, ["g"], "v", q, "x").collect()}
        for g in range(3):
            assert abs(got[g] - np.quantile(vals[g::3], q)) < 1e-9


def test_approx_quantiles_respect_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.gamma(3.0, 100.0, 20000)
    df = _system(spark, [(1, D(2020, 1, 1) + dt.timedelta(hours=i), float(v)) for i, v in enumerate(vals[:8760])])
    n = 8760
    srt = np.sort(vals[:8760])
    for r in loadstats.load_quantiles_approx(df).collect():
        below = np.searchsorted(srt, r["value"], side="left")
        at_or_below = np.searchsorted(srt, r["value"], side="right")
        assert below < (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n


def test_peak_hours_topk_ties(spark):
    rows = [(1, D(2020, 1, 1, h), float(h % 5)) for h in range(24)]
    out = loadstats.peak_hours_topk(_system(spark, rows), k=3).orderBy("rank").collect()
    assert [(r["rank"], r["datetime"].hour, r["load_mw"]) for r in out] == [(1, 4, 4.0), (2, 9, 4.0), (3, 14, 4.0)]


def test_record_month_ties_and_nulls(spark):
    share = spark.createDataFrame(
        [(1, 2020, 3, 40.0), (1, 2020, 5, 40.0), (1, 2020, 6, None), (1, 2019, 1, 10.0)],
        "market_id long, year int, month int, renewable_pct double",
    )
    r = mix.record_month(share).collect()[0]
    assert (r["year"], r["month"], r["renewable_pct"]) == (2020, 3, 40.0)


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, float(i), 5.0, float(i) * 2) for i in range(6)], "market_id long, a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(df, ("a", "b", "c")).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None
    assert got[("a", "c")] == 1.0 and got[("c", "a")] == 1.0 and len(got) == 9


def test_spearman_with_ties(spark):
    df = spark.createDataFrame([(1, x, y) for x, y in [(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (4.0, 4.0)]], "market_id long, x double, y double")
    r = stats.spearman_test(df, "x", "y").collect()[0]
    assert abs(r["rho"] - 0.948683) < 1e-6 and r["n"] == 4


def test_ols_simple_hc1_example(spark):
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "market_id long, x double, y double")
    got = {r["term"]: r for r in stats.ols_simple_hc1(df, "y", "x").collect()}
    assert abs(got["x"]["coef"] - 0.6) < 1e-12 and abs(got["const"]["coef"] - 2.2) < 1e-12
    assert abs(got["x"]["r2"] - 0.6) < 1e-12
    assert abs(got["x"]["se"] - 0.239444) < 1e-6


def _hc1_numpy(X, y):
    n, k = X.shape
    inv = np.linalg.inv(X.T @ X)
    b = inv @ X.T @ y
    e = y - X @ b
    cov = n / (n - k) * inv @ (X.T * e**2) @ X @ inv
    return b, np.sqrt(np.diag(cov))


def test_ols_hc1_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n = 60
    X = np.column_stack([np.ones(n), rng.normal(30, 5, n), rng.normal(3, 1, n), rng.integers(0, 2, n)])
    y = X @ np.array([1.0, -0.4, 17.5, 2.0]) + rng.normal(0, 1 + X[:, 2], n)
    df = spark.createDataFrame([(1, *map(float, X[i, 1:]), float(y[i])) for i in range(n)], "market_id long, a double, b double, c double, y double")
    got = {r["term"]: r for r in stats.ols_hc1(df, "y", ["a", "b", "c"]).collect()}
    b, se = _hc1_numpy(X, y)
    for i, t in enumerate(["const", "a", "b", "c"]):
        assert abs(got[t]["coef"] - b[i]) < 1e-8 * max(1, abs(b[i]))
        assert abs(got[t]["se"] - se[i]) < 1e-8 * max(1, se[i])
    simple = {r["term"]: r for r in stats.ols_simple_hc1(df, "y", "a").collect()}
    b1, se1 = _hc1_numpy(X[:, :2], y)
    assert abs(simple["a"]["se"] - se1[1]) < 1e-9 and abs(simple["const"]["se"] - se1[0]) < 1e-9


def test_revenue_adequacy_index_example(spark):
    sc = spark.createDataFrame(
        [(1, 2015 + i, 100, h, 1.0, 1.0, 1.0, 10.0) for i, h in enumerate([176, 171, 242])],
        "market_id long, year int, total_hours long, scarcity_hours long, annual_peak_mw double, avg_load_mw double, scarcity_hours_pct double, renewable_pct double",
    )
    cu = spark.createDataFrame(
        [(1, 2015 + i, 5, 50, p, 10.0) for i, p in enumerate([17.81, 19.26, 17.81])],
        "market_id long, year int, curtailment_risk_hours long, total_spring_hours long, curtailment_risk_pct double, renewable_pct double",
    )
    got = [r["revenue_adequacy_index"] for r in adequacy.revenue_adequacy_index(sc, cu).orderBy("year").collect()]
    assert got == [-0.077, -0.182, 0.259]
    first = adequacy.index_first_crossing(adequacy.revenue_adequacy_index(sc, cu)).collect()[0]
    assert (first["turned_negative"], first["year"]) == (True, 2015)


def test_band_is_clipped_one_sided(spark):
    curve = spark.createDataFrame([(1, dt.date(2025, 1, 1), "forecast", 99.0), (1, dt.date(2025, 2, 1), "forecast", 1.0)], "market_id long, month_date date, kind string, value double")
    hold = spark.createDataFrame([(1, 2.0)], "market_id long, rmse double")
    got = {r["forecast_pct"]: (r["lower_ci"], r["upper_ci"]) for r in forecast.forecast_with_band(curve, hold).collect()}
    assert abs(got[99.0][0] - 95.08) < 1e-12 and got[99.0][1] == 100.0
    assert got[1.0][0] == 0.0 and abs(got[1.0][1] - 4.92) < 1e-12


def test_share_sum_violations_threshold(spark):
    g = spark.createDataFrame([(1, 2020, 1, 102.0), (1, 2020, 2, 102.1), (1, 2020, 3, 98.5), (1, 2020, 4, 97.9)], "market_id long, year int, month int, pct_of_total_monthly double")
    got = [(r["month"], r["total_pct"]) for r in quality.share_sum_violations(g).collect()]
    assert sorted(got) == [(2, 102.1), (4, 97.9)]


def test_outage_capacity_hourly_matches_brute_force(spark):
    start = D(2021, 2, 10)
    rows = [
        (1, 1, 10.0, D(2021, 2, 9), None),
        (2, 1, 5.0, D(2021, 2, 10, 3, 15), D(2021, 2, 10, 5)),
        (3, 1, None, D(2021, 2, 10, 5), D(2021, 2, 10, 5, 0, 1)),
        (4, 2, 7.0, D(2021, 2, 20, 23, 59), D(2021, 3, 1)),
        (5, 2, 3.0, D(2021, 1, 1), D(2021, 2, 10)),
    ]
    outs = spark.createDataFrame(rows, "outage_id long, market_id long, capacity_mw double, outage_start timestamp_ntz, outage_end timestamp_ntz")
    markets = spark.createDataFrame([(1,), (2,), (3,)], "market_id long")
    got = {(r["market_id"], r["hour_start"]): (r["n_active"], r["offline_mw"]) for r in events.outage_capacity_hourly(outs, markets).collect()}
    assert len(got) == 3 * 264
    for m in (1, 2, 3):
        for i in range(264):
            h = start + dt.timedelta(hours=i)
            act = [r for r in rows if r[1] == m and r[3] < h + dt.timedelta(hours=1) and (r[4] is None or r[4] > h)]
            want = (len(act), sum(r[2] for r in act if r[2] is not None))
            assert got[(m, h)] == want, (m, h)


def test_holt_winters_fixed_matches_recurrence(spark):
    months = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(36)]
    y = [10 + 0.2 * i + 3 * math.sin(2 * math.pi * i / 12) for i in range(36)]
    rows = [(1, d, v, "train", True) for d, v in zip(months, y)]
    split = spark.createDataFrame(rows, "market_id long, month_date date, renewable_pct double, part string, series_ok boolean")
    out = forecast.holt_winters_fixed(split).orderBy("month_date").collect()
    a, b, g = forecast.FIXED_PARAMS
    level = sum(y[:12]) / 12
    trend = (sum(y[12:24]) / 12 - level) / 12
    seas = [v - level for v in y[:12]]
    fitted = []
    for t in range(36):
        s_old = seas[t]
        fitted.append(level + trend + s_old)
        nl = a * (y[t] - s_old) + (1 - a) * (level + trend)
        nb = b * (nl - level) + (1 - b) * trend
        seas.append(g * (y[t] - level - trend) + (1 - g) * s_old)
        level, trend = nl, nb
    fc = [level + h * trend + seas[36 + (h - 1) % 12] for h in range(1, 73)]
    assert len(out) == 36 + 72
    assert all(abs(r["value"] - v) < 1e-9 for r, v in zip(out, fitted + fc))
    assert [r["kind"] for r in out[35:37]] == ["fitted", "forecast"]
    assert out[36]["month_date"] == dt.date(2018, 1, 1)


def test_optimised_smoothing_recovers_noise_free_series():
    y = np.array([20 + 0.1 * i + 4 * np.sin(2 * np.pi * i / 12) for i in range(96)])
    (alpha, beta, gamma), theta, sse = forecast.hw_optimise(y)
    assert sse < 1e-6 * len(y)
    _, level, trend, seas = forecast.hw_run(y, alpha, beta, gamma, theta[0], theta[1], theta[2:])
    fc = forecast.hw_forecast(level, trend, seas, 12)
    truth = np.array([20 + 0.1 * i + 4 * np.sin(2 * np.pi * i / 12) for i in range(96, 108)])
    assert np.max(np.abs(fc - truth)) < 1e-3


@pytest.mark.parametrize("params", [(0.35, 0.05, 0.2), (0.6, 0.0, 0.3)])
def test_optimised_smoothing_recovers_known_parameters(params):
    """A long series that follows the model with random errors (made up)."""
    rng, alpha, beta, gamma = np.random.default_rng(5), *params
    level, trend, seas, y = 20.0, 0.05, [3 * np.sin(np.pi * i / 6) for i in range(12)], []
    for t in range(1500):
        error = rng.normal(0, 0.3)
        y.append(level + trend + seas[t] + error)
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        seas.append(seas[t] + gamma * error)
    y = np.array(y)
    found, theta, sse = forecast.hw_optimise(y)
    assert found == pytest.approx(params, abs=0.05)
    A, c = forecast._linear_paths(y, np.array([params]), 12)
    assert sse <= ((y - c[0] - A[0] @ np.linalg.lstsq(A[0], y - c[0], rcond=None)[0]) ** 2).sum()
    assert len(theta) == 14


def test_smoothing_fit_reports_its_criteria_and_seasonals(spark):
    rng = np.random.default_rng(8)
    rows = [(1, dt.date(2010 + i // 12, i % 12 + 1, 1), float(20 + 5 * np.sin(i / 2) + rng.normal()), True) for i in range(60)]
    r = forecast.holt_winters_fit(spark.createDataFrame(rows, "market_id long, month_date date, renewable_pct double, series_ok boolean")).first()
    fitted = forecast.hw_run(np.array([x[2] for x in rows]), r["alpha"], r["beta"], r["gamma"], r["initial_level"], r["initial_trend"], r["initial_seasonals"])[0]
    sse = float(((fitted - [x[2] for x in rows]) ** 2).sum())
    assert r["sse"] == pytest.approx(sse)
    # Three parameters and 14 initial values, of which one seasonal is free to trade with the level.
    assert r["aic"] == pytest.approx(60 * np.log(sse / 60) + 2 * 16) and r["bic"] == pytest.approx(60 * np.log(sse / 60) + np.log(60) * 16)


def test_series_split_flags(spark):
    full = [(1, dt.date(2015 + i // 12, i % 12 + 1, 1), 1.0) for i in range(30)]
    gap = [(2, dt.date(2015 + i // 12, i % 12 + 1, 1), 1.0) for i in range(30) if i != 5]
    short = [(3, dt.date(2015, i + 1, 1), 1.0) for i in range(12)]
    nulls = [(4, dt.date(2015 + i // 12, i % 12 + 1, 1), None if i == 3 else 1.0) for i in range(30)]
    share = spark.createDataFrame(full + gap + short + nulls, "market_id long, month_date date, renewable_pct double")
    ok = {r["market_id"]: r["series_ok"] for r in forecast.series_split(share, dt.date(2016, 12, 1)).collect()}
    assert ok == {1: True, 2: False, 3: False, 4: False}
    parts = forecast.series_split(share, dt.date(2016, 12, 1)).where("market_id = 1").groupBy("part").count().collect()
    assert {r["part"]: r["count"] for r in parts} == {"train": 24, "test": 6}


def test_order_bins_keep_order_and_quantiles_handle_edges(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate(
        [rng.normal(0, 1e-3, 300), -rng.gamma(2, 50, 300), rng.gamma(2, 5e4, 300), [0.0] * 20, [1.0, 2.0, 4.0, 1e-300, -1e300]]
    )
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    rows = df.select("v", loadstats.order_bin(F.col("v")).alias("b")).collect()
    pairs = sorted((r["v"], r["b"]) for r in rows)
    assert all(b1 <= b2 for (_, b1), (_, b2) in zip(pairs, pairs[1:]))
    groups = [(0, float(v)) for v in vals] + [(1, 7.0)] * 5 + [(2, -3.5)]
    g = spark.createDataFrame(groups, "g long, v double")
    for q in (0.0, 0.1, 0.37, 0.5, 1.0):
        got = {r["g"]: r["x"] for r in loadstats.exact_quantile(g, ["g"], "v", q, "x").collect()}
        assert got[0] == pytest.approx(np.quantile(vals, q), rel=1e-12, abs=1e-300)
        assert got[1] == 7.0 and got[2] == -3.5


def test_ols_diagnostics_match_numpy(spark):
    rng = np.random.default_rng(21)
    rows = []
    for i in range(48):
        year, month = 2015 + i // 12, i % 12 + 1
        share, gas = rng.uniform(5, 40), rng.uniform(1.5, 6)
        summer, winter = int(month in (6, 7, 8)), int(month in (12, 1, 2))
        trend = (year - 2015) * 12 + month
        proxy = 17.5 * gas - 0.2 * share + 3 * summer + rng.normal(0, 1.0)
        rows.append((1, year, month, share, gas, proxy, summer, winter, trend))
    df = spark.createDataFrame(
        rows,
        "market_id long, year int, month int, renewable_pct double, henry_hub_price double, "
        "implied_wholesale_price_proxy double, summer int, winter int, time_trend int",
    )
    r = stats.ols_diagnostics(df).collect()[0]
    X = np.array([[1.0, x[3], x[4], x[6], x[7], x[8]] for x in rows])
    yv = np.array([x[5] for x in rows])
    b = np.linalg.lstsq(X, yv, rcond=None)[0]
    e = yv - X @ b
    n, k = X.shape
    sse = float(e @ e)
    r2 = 1 - sse / float(((yv - yv.mean()) ** 2).sum())
    llf = -n / 2 * (np.log(2 * np.pi) + np.log(sse / n) + 1)
    assert r["r2"] == pytest.approx(r2, rel=1e-9)
    assert r["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - k), rel=1e-9)
    assert r["log_likelihood"] == pytest.approx(llf, rel=1e-9)
    assert r["aic"] == pytest.approx(-2 * llf + 2 * k, rel=1e-9)
    assert r["durbin_watson"] == pytest.approx(float((np.diff(e) ** 2).sum()) / sse, rel=1e-9)
    assert r["condition_number"] == pytest.approx(float(np.sqrt(np.linalg.cond(X.T @ X))), rel=1e-6)
    inv = np.linalg.inv(X.T @ X)
    half = 1.959963984540054 * np.sqrt(np.diag(n / (n - k) * inv @ (X.T * e**2 @ X) @ inv))
    for c, coef, reach in zip(r["coefficients"], b, half):
        assert (c["coefficient"], c["lower"], c["upper"]) == pytest.approx((coef, coef - reach, coef + reach), rel=1e-6)
    assert not r["exact_fit"]
    exact = stats.ols_diagnostics(df.withColumn("implied_wholesale_price_proxy", F.col("henry_hub_price") * 17.5)).first()
    assert exact["exact_fit"] and exact["r2"] == pytest.approx(1) and exact["durbin_watson"] is None and exact["f_robust"] is None
