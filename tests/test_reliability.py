"""Anomalies, scarcity episodes, lost energy, priced load and revisions on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators.adequacy import scarcity_episodes
from gridlens.operators.anomalies import judge_load, without_anomalies
from gridlens.operators.events import outage_energy_lost
from gridlens.operators.ingest import generation_revisions, load_rows
from gridlens.operators.prices import load_weighted_price

D = dt.datetime


def load(spark, rows):
    rows = spark.createDataFrame([(1, t, "TOTAL", v) for t, v in rows], "market_id bigint, datetime timestamp_ntz, zone string, load_mw double")
    return load_rows(rows)


def values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_spikes_and_zeros_are_out_of_line(spark):
    rows = load(spark, [(D(2020, 1, 1, h), v) for h, v in enumerate([100.0, 110.0, 120.0, 1000.0, 0.0])] + [(D(2020, 2, 1), 0.0)])
    judged = judge_load(rows)
    assert values(judged.where("kind is not null").select("month", "load_mw", "typical_mw", "kind")) == [(1, 0.0, 115.0, "low"), (1, 1000.0, 115.0, "high"), (2, 0.0, None, "low")]
    assert without_anomalies(rows).columns == rows.columns and without_anomalies(rows).count() == 3


def test_an_episode_goes_on_over_new_year(spark):
    hours = [(D(2020, 6, 1, 15), 95.0), (D(2020, 6, 1, 16), 100.0), (D(2020, 6, 1, 16), 91.0), (D(2020, 6, 1, 17), 80.0), (D(2020, 6, 1, 18), 92.0)]
    winter = [(D(2020, 12, 31, 23), 90.0), (D(2021, 1, 1, 0), 50.0), (D(2021, 1, 1, 1), 45.0), (D(2021, 1, 1, 3), 44.0)]
    found = values(scarcity_episodes(load(spark, hours + winter)).withColumn("excess_mwh", F.round("excess_mwh", 6)))
    assert sorted(found) == [
        (1, D(2020, 6, 1, 15), D(2020, 6, 1, 16), 2, 100.0, 15.0),
        (1, D(2020, 6, 1, 18), D(2020, 6, 1, 18), 1, 92.0, 2.0),
        (1, D(2020, 12, 31, 23), D(2021, 1, 1, 1), 3, 90.0, 5.0),
    ]


def test_an_outage_is_divided_among_its_years(spark):
    rows = [
        (1, "gas", 100.0, D(2019, 12, 31, 22), D(2020, 1, 1, 3)), (1, "gas", None, D(2020, 5, 1), D(2020, 5, 1, 1)), (1, "gas", 5.0, D(2020, 5, 2), D(2020, 5, 2)),
        (1, "gas", 10.0, D(2024, 12, 31, 12), None), (1, "coal", 7.0, D(2014, 12, 31), D(2015, 1, 1)), (1, "wind", 1.0, D(2018, 12, 31), D(2019, 1, 1)),
    ]
    outages = spark.createDataFrame(rows, "market_id bigint, fuel_type string, capacity_mw double, outage_start timestamp_ntz, outage_end timestamp_ntz")
    assert values(outage_energy_lost(outages)) == [
        (1, "gas", 2019, 1, 2.0, 200.0, 0, 0.0), (1, "gas", 2020, 2, 4.0, 300.0, 0, 0.0), (1, "gas", 2024, 0, 0.0, 0.0, 1, 120.0), (1, "wind", 2018, 1, 24.0, 24.0, 0, 0.0),
    ]


def test_weekends_keep_the_price_of_friday(spark):
    hours = [(D(2020, 1, 2, 5), 7.0), (D(2020, 1, 3, 5), 100.0), (D(2020, 1, 5, 5), 300.0), (D(2020, 2, 9), 0.0)]
    days = spark.createDataFrame([("H", dt.date(2020, 1, 3), 2.0), ("H", dt.date(2020, 1, 4), 3.0), ("H", dt.date(2020, 1, 4), 5.0)], "hub_code string, day date, price double")
    markets = spark.createDataFrame([(1, "H"), (2, None)], "market_id bigint, hub_code string")
    assert values(load_weighted_price(load(spark, hours), days, markets, heat_rate=10)) == [(1, 2020, 1, 2, 400.0, 14000.0, 30.0, 35.0), (1, 2020, 2, 1, 0.0, 0.0, 40.0, None)]


def test_releases_are_compared_per_month(spark):
    first, last = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    rows = [("R : wind", first, "2", "1"), ("R : wind", last, "2.1", "--"), ("R : wind", last, "2.1", "--"), ("R : biomass", first, "1", None), ("R : other", last, "3", None)]
    reports = spark.createDataFrame(rows, "description string, release_date date, jan_2019 string, feb_2019 string")
    markets = spark.createDataFrame([(1, "R")], "market_id bigint, region_label string")
    month = dt.date(2019, 1, 1)
    assert values(generation_revisions(reports, markets)) == [(1, month, "other", 2, first, last, 1000.0, 3000.0, 200.0), (1, month, "wind", 2, first, last, 2000.0, 2100.0, 5.0)]
