"""Filled load series, coincident peaks, outages by demand, and forecast tests on small hand-built inputs."""

import datetime as dt

import numpy as np
import pytest

from gridlens.operators import anomalies, forecast, netload, planning
from gridlens.operators.stationarity import dickey_fuller, stationarity_test

LOAD = "market_id long, zone string, datetime timestamp_ntz, load_mw double"
SPLIT = "market_id long, month_date date, renewable_pct double, series_ok boolean"


def _hour(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H")


def test_short_gaps_are_filled_and_long_ones_stay(spark):
    rows = [("A", "2021-12-31 22", 100.0), ("A", "2022-01-01 01", 160.0), ("A", "2022-01-01 01", 164.0), ("A", "2022-01-01 08", 1.0), ("A", "2022-01-01 16", 5.0), ("B", "2022-01-01 00", 7.0)]
    got = planning.fill_hours(spark.createDataFrame([(1, z, _hour(t), v) for z, t, v in rows], LOAD)).collect()
    a = {r["datetime"]: (r["load_mw"], r["filled"]) for r in got if r["zone"] == "A"}
    assert a[_hour("2021-12-31 23")] == (pytest.approx(100 + 62 / 3), True)
    assert a[_hour("2022-01-01 00")] == (pytest.approx(100 + 124 / 3), True)
    assert a[_hour("2022-01-01 01")] == (162.0, False)
    assert sum(filled for _, filled in a.values()) == 2 + 6 and len(a) == 12  # 7 hours are too long a gap
    assert [(r["load_mw"], r["filled"]) for r in got if r["zone"] == "B"] == [(7.0, False)]


def test_judged_readings_become_hours_without_another_shuffle(spark):
    rows = [(1, "A", _hour(t), 2022, m, v) for t, m, v in (("2022-01-31 23", 1, 10.0), ("2022-01-31 23", 1, 20.0), ("2022-02-01 01", 2, 25.0))]
    load = spark.createDataFrame(rows, "market_id long, zone string, datetime timestamp_ntz, year int, month int, load_mw double")
    series = planning.fill_hours(anomalies.without_anomalies(load))
    assert sorted(r["load_mw"] for r in series.collect()) == [15.0, 20.0, 25.0]
    # One by month and one by zone.
    initial = series._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert initial.count("Exchange hashpartitioning") == 2


def test_peak_hours_divide_demand_among_zones(spark):
    june, july, tie = _hour("2022-07-01 00"), _hour("2022-07-09 17"), _hour("2022-07-10 17")
    rows = [("TOTAL", june, 9.0), ("TOTAL", july, 8.0), ("TOTAL", tie, 8.0), ("A", june, 100.0), ("A", july, 200.0), ("A", tie, 999.0), ("B", june, 450.0), ("B", july, 450.0), ("C", tie, 1.0)]
    rows += [("TOTAL", _hour("2022-12-01 10"), 99.0), ("A", _hour("2022-12-01 10"), 1.0)]
    got = planning.coincident_peak_shares(spark.createDataFrame([(1, *r) for r in rows], LOAD)).collect()
    assert sorted((r["zone"], r["year"], r["n_peaks"], r["coincident_mw"], r["share_pct"]) for r in got) == [("A", 2022, 2, 150.0, 25.0), ("B", 2022, 2, 450.0, 75.0)]


def test_an_outage_counts_in_every_hour_it_touches(spark):
    hours = spark.createDataFrame([(1, _hour(f"2022-03-01 {h:02d}")) for h in range(1, 8)] + [(2, _hour("2022-03-01 03"))], "market_id long, datetime timestamp_ntz")
    times = [("2022-03-01 02:00", "2022-03-01 04:00", 10.1), ("2022-03-01 03:30", "2022-03-01 03:40", 0.2), ("2022-03-01 04:00", "2022-03-01 04:01", None)]
    times += [("2022-03-01 05:00", "2022-03-01 05:00", 5.0), ("2022-03-01 05:00", None, 7.0), ("2021-01-01 00:00", "2022-03-01 00:30", 3.0)]
    outages = [(1, *[t and dt.datetime.fromisoformat(t) for t in (a, b)], mw) for a, b, mw in times]
    outages = spark.createDataFrame(outages, "market_id long, outage_start timestamp_ntz, outage_end timestamp_ntz, capacity_mw double")
    got = {(r["market_id"], r["datetime"].hour): r["offline_mw"] for r in planning.offline_capacity(hours, outages).collect()}
    assert got == {(1, 1): 3.0, (1, 2): 0.0, (1, 3): 10.1, (1, 4): 10.3, (1, 5): 0.0, (1, 6): 0.0, (1, 7): 0.0, (2, 3): 0.0}


def test_months_weigh_by_their_days(spark):
    rows = [(1, 2022, m, 18, "summer", v, 0.0, 0.0, v) for m, v in ((6, 100.0), (7, 200.0))]
    net = spark.createDataFrame(rows, "market_id long, year int, month int, hour int, season string, avg_load_mw double, avg_wind_mw double, avg_solar_mw double, net_load_mw double")
    assert netload.duck_curve(net, by_days=True).first()["net_load_mw"] == pytest.approx(150.82, abs=0.005)
    assert netload.duck_curve(net).first()["net_load_mw"] == 150.0


def _split(spark, *series):
    rows = [(i, dt.date(2015 + t // 12, t % 12 + 1, 1), float(v), ok) for i, (x, ok) in enumerate(series) for t, v in enumerate(x)]
    return spark.createDataFrame(rows, SPLIT)


def test_forecast_errors_grow_from_known_months_only(spark):
    steady = np.tile(np.arange(12.0), 3)
    jump = np.r_[np.tile(np.arange(12.0), 2), 5.0, np.arange(1.0, 4.0)]
    got = {(r["market_id"], r["horizon"]): r for r in forecast.forecast_error_by_horizon(_split(spark, (steady, True), (jump, True), (steady, False), (steady[:24], True))).collect()}
    assert {m for m, _ in got} == {0, 1} and max(h for m, h in got if m == 0) == 12
    assert got[0, 1]["n_forecasts"] == 12 and got[0, 12]["n_forecasts"] == 1
    assert got[0, 1]["rmse"] == pytest.approx(0, abs=1e-9) and got[0, 1]["naive_rmse"] == 0
    # From the first origin nothing is known of the jump: the forecast of that month is 0 and the next ones are right.
    assert got[1, 4]["n_forecasts"] == 1 and got[1, 4]["rmse"] == pytest.approx(0, abs=1e-9)
    assert got[1, 1]["n_forecasts"] == 4 and got[1, 1]["naive_rmse"] == pytest.approx(2.5)
    assert got[0, 1]["mape_pct"] == pytest.approx(0, abs=1e-9)


def test_dickey_fuller_tells_a_stable_level_from_a_random_walk(spark):
    noise = np.random.default_rng(5).normal(size=240)
    n, stable = dickey_fuller(noise)
    _, walk = dickey_fuller(np.cumsum(noise))
    assert n == 227 and stable < -2.86 < walk
    assert dickey_fuller(noise + 1e6)[1] == pytest.approx(stable, rel=1e-6)
    # The textbook form of the same regression.
    change = np.diff(noise)
    design = np.array([[1, noise[t - 1], *[change[t - 1 - k] for k in range(1, 13)]] for t in range(13, 240)])
    target = change[12:]
    square = np.linalg.inv(design.T @ design)
    fitted = square @ design.T @ target
    variance = ((target - design @ fitted) ** 2).sum() / (227 - 14)
    assert stable == pytest.approx(fitted[1] / np.sqrt(variance * square[1, 1]), rel=1e-9)
    got = {(r["market_id"], r["series"]): r for r in stationarity_test(_split(spark, (noise, True), (np.ones(60), True), (noise[:30], True), (noise[:5], True))).collect()}
    assert got[0, "level"]["stationary"] and got[0, "yearly_change"]["n_obs"] == 215
    assert got[1, "level"]["statistic"] is None and got[1, "level"]["stationary"] is None
    assert (2, "level") in got and (2, "yearly_change") not in got and (3, "level") not in got


def test_findings_repeat_the_figures_of_their_analyses(spark, data_dir):
    from gridlens.plans import jobs

    folder = f"{data_dir}/odd"
    got = {r["market_id"]: r for r in jobs.market_key_findings(spark, folder).collect()}
    assert sorted(got) == sorted(r["market_id"] for r in spark.read.parquet(f"{folder}/markets.parquet").collect())
    index = {r["market_id"]: r["revenue_adequacy_index"] for r in jobs.revenue_adequacy_index(spark, folder).where("year = 2024").collect()}
    peaks = {r["market_id"]: r["peak_demand_mw"] for r in jobs.event_summary(spark, folder).collect()}
    assert index and peaks
    for market, row in got.items():
        assert row["adequacy_index_2024"] == (pytest.approx(index[market]) if index.get(market) is not None else None)
        assert row["event_peak_mw"] == peaks.get(market)
