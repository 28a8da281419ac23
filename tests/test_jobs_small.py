"""Gates, back-tests and projections on small hand-built inputs."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from gridlens.operators import adequacy, forecast, quality


def _month(i):
    return dt.date(2015 + i // 12, i % 12 + 1, 1)


def test_ingestion_gate_rules_pass_and_fail(spark):
    fuels = ["coal", "hydro", "natural_gas", "nuclear", "other", "solar", "wind"]
    gen_rows = [(1, y, 1, f, 1.0) for y in range(2015, 2025) for f in fuels]
    gen_rows += [(2, y, 1, f, None if f == "coal" else 1.0) for y in range(2016, 2025) for f in fuels[:6]]
    gen = spark.createDataFrame(gen_rows, "market_id long, year int, month int, fuel_type string, generation_mwh double")
    load = spark.createDataFrame([(1, y) for y in range(2015, 2025)] + [(2, 2020)], "market_id long, year int")
    prices = spark.createDataFrame([("H1", 2015, m) for m in range(1, 13)] * 9, "hub_code string, year int, month int")
    event = spark.createDataFrame([(1, "event")] * 601 + [(2, "event")] * 10 + [(2, "baseline")] * 900, "market_id long, slice string")
    markets = spark.createDataFrame([(1, "H1"), (2, None), (3, "H2")], "market_id long, hub_code string")
    got = {(r["market_id"], r["rule"]): r["passed"] for r in quality.ingestion_gate(gen, load, prices, event, markets).collect()}
    rules = ["generation_year_range", "all_fuel_types", "no_null_generation", "load_year_coverage", "gas_prices_loaded", "event_data_loaded", "overall"]
    assert all(got[(1, r)] for r in rules)
    assert not any(got[(2, r)] for r in rules)
    assert not any(got[(3, r)] for r in rules)


def test_holdout_fixed_matches_brute_force(spark):
    n = 60
    y = [5 + 0.15 * i + 2 * math.sin(2 * math.pi * i / 12) + (0.3 if i % 5 == 0 else 0.0) for i in range(n)]
    cutoff = _month(47)
    rows = [(1, _month(i), y[i], "train" if _month(i) <= cutoff else "test", True) for i in range(n)]
    split = spark.createDataFrame(rows, "market_id long, month_date date, renewable_pct double, part string, series_ok boolean")
    r = forecast.forecast_holdout_fixed(split).collect()[0]
    train, test = np.array(y[:48]), np.array(y[48:])
    l0, b0, s0 = forecast.hw_initial_state(train)
    _, level, trend, seas = forecast.hw_run(train, 0.5, 0.1, 0.3, l0, b0, s0)
    fc = [level + h * trend + seas[(h - 1) % 12] for h in range(1, 13)]
    want = math.sqrt(sum((a - f) ** 2 for a, f in zip(test, fc)) / 12)
    assert (r["n_train"], r["n_test"]) == (48, 12)
    assert abs(r["rmse"] - want) < 1e-9
    short = split.where(F.col("month_date") >= _month(30))
    assert forecast.forecast_holdout_fixed(short).count() == 0


def test_adequacy_projection_matches_numpy(spark):
    idx = spark.createDataFrame(
        [(1, 2015 + i, x, r) for i, (x, r) in enumerate([(10.0, 0.2), (12.0, 0.1), (15.0, -0.1), (18.0, -0.2), (20.0, None)])]
        + [(2, 2015, 10.0, 0.0), (2, 2016, 10.0, 0.1)],
        "market_id long, year int, renewable_pct double, revenue_adequacy_index double",
    )
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(24)]
    fc = spark.createDataFrame(
        [(m, d, 20.0 + 10 * i / 24) for m in (1, 2) for i, d in enumerate(months)] + [(1, dt.date(2019, 6, 1), 99.0)],
        "market_id long, date date, forecast_pct double",
    )
    out = {(r["market_id"], r["year"]): r for r in adequacy.adequacy_projection(idx, fc).collect()}
    x = np.array([10.0, 12.0, 15.0, 18.0])
    yv = np.array([0.2, 0.1, -0.1, -0.2])
    slope, intercept = np.polyfit(x, yv, 1)
    for year in (2020, 2021):
        f = np.mean([20.0 + 10 * i / 24 for i, d in enumerate(months) if d.year == year])
        r = out[(1, year)]
        assert abs(r["forecast_pct"] - f) < 1e-12
        assert abs(r["projected_rai"] - (intercept + slope * f)) < 1e-12
    first = [y for y in (2020, 2021) if intercept + slope * np.mean([20.0 + 10 * i / 24 for i, d in enumerate(months) if d.year == y]) <= -0.5]
    assert out[(1, 2020)]["threshold_year"] == (first[0] if first else None)
    assert (1, 2019) not in out
    assert not any(k[0] == 2 for k in out)


def test_study_over_stored_tables_matches_raw(spark, data_dir):
    from frames import assert_same_rows, spark_rows
    from gridlens.plans import jobs
    from gridlens.plans.study import MarketStudy

    folder = f"{data_dir}/sf0.001"
    stored = {
        "load": jobs.ingest_load(spark, folder),
        "generation": jobs.ingest_generation(spark, folder),
        "fuel_prices": jobs.ingest_fuel_prices(spark, folder),
    }
    from_raw = MarketStudy(spark, folder)
    from_tables = MarketStudy.from_stored(spark, folder, stored)
    for name in ("adequacy_index", "duck", "price_data"):
        assert_same_rows(spark_rows(getattr(from_tables, name)), spark_rows(getattr(from_raw, name)))


def test_rollover_moves_only_midnight_rows_by_a_day(spark, data_dir):
    from gridlens.operators import ingest
    from gridlens.plans import jobs
    from gridlens.sources.raw import RawInputs

    folder = f"{data_dir}/odd"
    assert jobs.ingest_load(spark, folder).count() == jobs.ingest_load_rollover(spark, folder).count()
    raw = RawInputs(spark, folder)
    key = ["market_id", "workbook", "sheet_row", "zone_header"]
    plain = ingest.load_cells(raw.load_readings, raw.markets).where("reason IS NULL").select(*key, "time_text", F.col("datetime").alias("a"))
    rolled = ingest.load_cells(raw.load_readings, raw.markets, rollover=True).where("reason IS NULL").select(*key, F.col("datetime").alias("b"))
    j = plain.join(rolled, key, "full_outer")
    midnight = F.trim(F.replace(F.col("time_text"), F.lit(" DST"), F.lit(""))).endswith(" 24:00")
    want = F.when(midnight, F.timestamp_add("DAY", F.lit(1), F.col("a"))).otherwise(F.col("a"))
    assert j.where(F.col("a").isNull() | F.col("b").isNull() | (F.col("b") != want)).count() == 0
    assert j.where(midnight).count() > 0


def test_analysis_gate_passes_one_market_and_fails_each_rule(spark):
    fuels = ["coal", "hydro", "natural_gas", "nuclear", "other", "solar", "wind"]
    mix = [(1, y, f) for y in range(2015, 2025) for f in fuels] + [(2, 2015, "coal")]
    mix = spark.createDataFrame(mix, "market_id long, year int, fuel_type string")
    share = spark.createDataFrame([(1,), (2,)], "market_id long")
    prices = spark.createDataFrame([(1,)] * 51 + [(2,)] * 50, "market_id long")
    event = spark.createDataFrame([(1, 60_001.0), (2, 60_000.0)], "market_id long, demand_mw double")
    curve = [(1, 2019, "summer", 5.0), (1, 2024, "summer", 6.0), (1, 2019, "winter", 9.0), (2, 2019, "winter", 1.0), (2, 2024, "winter", 2.0)]
    curve = spark.createDataFrame(curve, "market_id long, year int, season string, duck_curve_depth_mw double")
    annual = spark.createDataFrame([(1, 2015, 10.0), (1, 2024, 11.0), (2, 2015, 10.0), (2, 2024, 10.0)], "market_id long, year int, renewable_pct double")
    markets = spark.createDataFrame([(1,), (2,), (3,)], "market_id long")

    def judge(exports, views):
        rows = quality.analysis_gate(mix, share, prices, event, curve, annual, markets, exports, views_published=views).collect()
        return {(r["market_id"], r["rule"]): r["passed"] for r in rows}

    got = judge({"a": 1, "b": 1, "c": 1, "d": 9}, True)
    rules = [rule for market, rule in got if market == 1]
    not_empty = {r for r in rules if r.endswith("_not_empty")}
    assert len(rules) == 14 and len(not_empty) == 5 and all(got[1, r] for r in rules)
    assert {r for r in rules if got[2, r]} == not_empty | {"exports_written", "views_published"}
    assert {r for r in rules if got[3, r]} == {"exports_written", "views_published"}
    got = judge({"a": 1, "b": 1, "c": 1, "d": 0}, False)
    assert {r for r in rules if not got[1, r]} == {"exports_written", "views_published", "overall"}
