"""Column helpers: time parsing, rounding, number parsing, labels."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions import (
    file_name_year,
    normalise_zone,
    outage_fuel_type,
    parse_hour_ending,
    parse_number,
    round_half_away,
    round_half_even,
    workbook_of,
)
from gridlens.functions.stats import correlation_p_value, normal_two_sided_p
from gridlens.functions.timeparse import with_hour_ending

D = dt.datetime


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


TIME_CASES = [
    ("12/31/2020 24:00", D(2020, 12, 31, 0), D(2021, 1, 1, 0)),
    ("11/01/2020 02:00", D(2020, 11, 1, 2), D(2020, 11, 1, 2)),
    ("11/01/2020 02:00 DST", D(2020, 11, 1, 2), D(2020, 11, 1, 2)),
    (" 03/08/2020 02:00 ", D(2020, 3, 8, 2), D(2020, 3, 8, 2)),
    ("2020-01-01 00:30:00", D(2020, 1, 1, 0), D(2020, 1, 1, 0)),
    ("2020-01-01 01:30:00", D(2020, 1, 1, 2), D(2020, 1, 1, 2)),
    ("2020-01-01 01:59:59.997", D(2020, 1, 1, 2), D(2020, 1, 1, 2)),
    ("2019-12-31 23:59:59.997", D(2020, 1, 1, 0), D(2020, 1, 1, 0)),
    ("2020-01-02 00:00:00", D(2020, 1, 2, 0), D(2020, 1, 2, 0)),
    ("junk", None, None),
    ("#VALUE!", None, None),
    ("", None, None),
    (None, None, None),
    ("02/30/2021 05:00", None, None),
    ("13/01/2021 05:00", None, None),
    ("2021-02-10 25:00:00", None, None),
    # A free-text note standing in for an annotated cell; made up for the test.
    ("see note: meter data estimated", None, None),
]


def test_hour_ending_column_and_staged_forms_agree(spark):
    df = _one_col(spark, [c[0] for c in TIME_CASES])
    out = (
        with_hour_ending(df, "v", "staged")
        .withColumn("plain", parse_hour_ending(F.col("v")))
        .transform(lambda d: with_hour_ending(d, "v", "rolled", rollover=True))
        .collect()
    )
    got = {r["v"]: (r["staged"], r["plain"], r["rolled"]) for r in out}
    for text, same_day, rolled in TIME_CASES:
        staged, plain, roll = got[text]
        assert staged == same_day, text
        assert plain == same_day, text
        assert roll == rolled, text


def test_hour_ending_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        r = with_hour_ending(_one_col(spark, ["03/08/2020 02:00"]), "v", "t").collect()[0]
        assert r["t"] == D(2020, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rounding_styles(spark):
    df = _one_col(spark, [0.125, 1.015, -0.125, 2.5, 12.3456], "double")
    out = df.select(
        "v", round_half_away("v", 2).alias("a"), round_half_even("v", 2).alias("e"), round_half_away("v", 0).alias("a0")
    ).collect()
    got = {r["v"]: (r["a"], r["e"], r["a0"]) for r in out}
    assert got[0.125][:2] == (0.13, 0.12)
    assert got[1.015][:2] == (1.01, 1.01)
    assert got[-0.125][:2] == (-0.13, -0.12)
    assert got[2.5][2] == 3.0
    assert got[12.3456][:2] == (12.35, 12.35)


def test_parse_number_sentinels(spark):
    cells = ["1,234", "--", "NM", "", "nan", "0", "-5", "W", None, " 7.5 ", "1.5d", "0x10", "1e3", "NaN", "Infinity"]
    df = _one_col(spark, cells)
    out = {r["v"]: r["n"] for r in df.select("v", parse_number("v", strip_commas=True).alias("n")).collect()}
    assert out["1,234"] == 1234.0
    assert out[" 7.5 "] == 7.5
    assert out["1e3"] == 1000.0
    assert out["0"] == 0.0 and out["-5"] == -5.0
    for bad in ("--", "NM", "", "nan", "W", None, "1.5d", "0x10", "NaN", "Infinity"):
        assert out[bad] is None, bad
    no_commas = _one_col(spark, ["1,234"]).select(parse_number("v").alias("n")).collect()[0]["n"]
    assert no_commas is None


def test_zone_and_fuel_labels(spark):
    rows = [(" upper_valley ", "LMX"), ("Lmx", "LMX"), ("TOTAL", "M1"), ("EAST", None), ("LZ_001_02", "LMX"), ("Ncen", "X")]
    df = spark.createDataFrame(rows, "h string, code string")
    zones = [r["z"] for r in df.select(normalise_zone("h", "code").alias("z")).collect()]
    assert zones == ["UVAL", "TOTAL", "TOTAL", "EAST", "LZ_001_02", "NCEN"]
    labels = _one_col(spark, ["Natural Gas", " GAS", "coal ", "NUCLEAR", "Biomass", "Hydro", None])
    fuels = [r["f"] for r in labels.select(outage_fuel_type("v").alias("f")).collect()]
    assert fuels == ["natural_gas", "natural_gas", "coal", "nuclear", "other", "hydro", "other"]


def test_file_names(spark):
    paths = [
        "landing/load/lmx/native_load_2019_rev1.xlsx",
        "landing/load/m1/native_load_2019.xlsx",
        "landing/load/m1/README.txt",
        "landing/load/2020/native_load.xlsx",
        "x_rev12.csv",
    ]
    df = _one_col(spark, paths)
    out = df.select(workbook_of("v").alias("w"), file_name_year("v").alias("y")).collect()
    assert [r["w"] for r in out] == [
        "landing/load/lmx/native_load_2019.xlsx",
        "landing/load/m1/native_load_2019.xlsx",
        "landing/load/m1/README.txt",
        "landing/load/2020/native_load.xlsx",
        "x.csv",
    ]
    assert [r["y"] for r in out] == [2019, 2019, None, None, None]


def test_year_of_a_name_takes_one_search(spark):
    names = spark.createDataFrame([("a/load_2019_2020.xlsx",), ("2018/load.xlsx",), (None,)], "v string").select(file_name_year("v").alias("y"))
    assert [r["y"] for r in names.collect()] == [2019, None, None]
    assert names._jdf.queryExecution().analyzed().toString().count("regexp_extract(") == 1


def test_tail_probabilities(spark):
    df = spark.createDataFrame([(1.959963984540054, 0.9999, 3), (0.0, 1.0, 10), (None, 0.5, 2)], "z double, r double, n long")
    out = df.select(
        normal_two_sided_p("z").alias("p"), correlation_p_value(F.col("r"), F.col("n")).alias("pr")
    ).collect()
    assert abs(out[0]["p"] - 0.05) < 1e-9
    assert abs(out[1]["p"] - 1.0) < 1e-12
    assert out[2]["p"] is None
    assert out[1]["pr"] == 0.0
    assert out[2]["pr"] is None
    # t = 2.228 with 10 degrees of freedom is the two-sided 5 % point.
    t, n = 2.228138851986, 12
    r = t / (t * t + n - 2) ** 0.5
    p = spark.range(1).select(correlation_p_value(F.lit(r), F.lit(n)).alias("p")).collect()[0]["p"]
    assert abs(p - 0.05) < 1e-6


def test_omnibus_normality_separates_normal_from_skewed(spark):
    import numpy as np

    from gridlens.functions.stats import omnibus_normality

    rng = np.random.default_rng(1)
    rows = [(0, float(v)) for v in rng.normal(0, 1, 400)] + [(1, float(v)) for v in rng.exponential(1.0, 400)]
    df = spark.createDataFrame(rows, "g long, v double")
    agg = df.groupBy("g").agg(
        F.skewness("v").alias("s"), (F.kurtosis("v") + 3.0).alias("k"), F.count("*").alias("n")
    )
    k2, p = omnibus_normality(F.col("s"), F.col("k"), F.col("n"))
    got = {r["g"]: (r["k2"], r["p"]) for r in agg.select("g", k2.alias("k2"), p.alias("p")).collect()}
    assert got[0][1] > 0.01
    assert got[1][1] < 1e-6 and got[1][0] > 30


def test_landing_selection_and_refusal(spark):
    import datetime as dt

    import pytest as _pytest

    from gridlens.sources.landing import file_manifest, landing_file_selection, qualified_load_files

    t = dt.datetime(2020, 1, 1)
    files = [
        ("landing/load/m1/native_load_2019.xlsx", 1, "load", 10, t),
        ("landing/load/m1/native_load_2019_rev1.xlsx", 1, "load", 12, t),
        ("landing/load/m1/._native_load_2018.xlsx", 1, "load", 4096, t),
        ("landing/load/m1/~$native_load_2018.xlsx", 1, "load", 165, t),
        ("landing/load/m1/native_load_2018_copy.xlsx", 1, "load", 0, t),
        ("landing/load/m1/NATIVE_LOAD_2014.XLSX", 1, "load", 10, t),
        ("landing/load/m1/README.txt", 1, "other", 10, t),
        ("landing/load/m9/native_load_2020.xlsx", 9, "load", 7, t),
        ("landing/load/x/native_load_2020.xlsx", None, "load", 7, t),
    ]
    lf = spark.createDataFrame(files, "file_path string, market_id long, kind string, size_bytes long, modified_at timestamp")
    sel = {r["file_path"].split("/")[-1]: (r["year"], r["qualified"]) for r in landing_file_selection(lf).collect()}
    assert sel["native_load_2019.xlsx"] == (2019, True)
    assert sel["native_load_2019_rev1.xlsx"] == (2019, True)
    assert sel["._native_load_2018.xlsx"][1] is False and sel["~$native_load_2018.xlsx"][1] is False
    assert sel["native_load_2018_copy.xlsx"] == (2018, False)
    assert sel["NATIVE_LOAD_2014.XLSX"] == (2014, False)
    assert "README.txt" not in sel
    markets = spark.createDataFrame([(1,), (2,)], "market_id long")
    man = {(r["market_id"], r["year"]): (r["present"], r["n_files"], r["total_bytes"]) for r in file_manifest(markets, lf).collect()}
    assert len(man) == 20 and man[(1, 2019)] == (True, 2, 22) and man[(2, 2019)] == (False, 0, 0)
    assert qualified_load_files(lf).count() == 4
    # A workbook whose name carries no year must stop the ingest.
    bad = lf.unionByName(spark.createDataFrame([("landing/load/m1/native_load.xlsx", 1, "load", 5, t)], lf.schema))
    with _pytest.raises(Exception, match="without a year"):
        qualified_load_files(bad).count()


def test_usual_and_unusual_times_agree(spark):
    # Times made up for the test; half past goes to the even hour.
    texts = ["12/31/2019 24:00", "01/02/2019 00:30", "01/02/2019 01:30", "2019-01-02 01:30:00.000", "2019-01-02 02:30:00.0001", "2019-01-02 23:59:59.997"]
    texts += ["13/01/2019 01:00", "01/02/2019 24:30", "01/02/2019 25:00", "2019-01-02 24:00:00", "2019-01-02 00:24:00", "1/2/2019 3:00", "2019-01-02 02:30:00.0000001"]
    for rollover in (False, True):
        both = with_hour_ending(_one_col(spark, texts), "v", "staged", rollover).withColumn("plain", parse_hour_ending(F.col("v"), rollover))
        assert both.where("not (staged <=> plain)").collect() == []
