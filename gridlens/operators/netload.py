"""Average-day load profiles, net load and the duck curve.

Wind and solar come from monthly energy, so they are flat within a month and
cancel out of the depth (evening peak minus trough) when every hour of each
month is present: the depth then depends on load alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import season_of


def hourly_profile(system_load: DataFrame) -> DataFrame:
    """Mean load per market, year, month and hour of day, with the season."""
    return system_load.groupBy("market_id", "year", "month", "hour").agg(
        season_of(F.col("month")).alias("season"),
        F.avg("load_mw").alias("avg_load_mw"),
    ).select("market_id", "year", "month", "hour", "season", "avg_load_mw")


def net_load_monthly(profile: DataFrame, avg_power: DataFrame) -> DataFrame:
    """Hourly profile minus the month's average wind and solar output; a
    month without generation keeps its rows with wind and solar 0."""
    j = profile.join(avg_power, ["market_id", "year", "month"], "left")
    wind = F.coalesce(F.col("avg_wind_mw"), F.lit(0.0))
    solar = F.coalesce(F.col("avg_solar_mw"), F.lit(0.0))
    return j.select(
        "market_id",
        "year",
        "month",
        "hour",
        "season",
        "avg_load_mw",
        wind.alias("avg_wind_mw"),
        solar.alias("avg_solar_mw"),
        (F.col("avg_load_mw") - wind - solar).alias("net_load_mw"),
    )


def duck_curve(net_load: DataFrame, evening_hours: Sequence[int] = (17, 21), by_days: bool = False) -> DataFrame:
    """Average-day net load per market, year and season with trough, evening peak and depth.

    A season's curve is the mean of its monthly profiles, each weighted by the days of its month if ``by_days``."""
    lo, hi = evening_hours
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))

    def mean(c: str) -> Column:
        return (F.sum(F.col(c) * days) / F.sum(days) if by_days else F.avg(c)).alias(c)

    seasonal = net_load.groupBy("market_id", "year", "season", "hour").agg(*map(mean, ("avg_load_mw", "avg_wind_mw", "avg_solar_mw", "net_load_mw")))
    w = Window.partitionBy("market_id", "year", "season")
    net = F.col("net_load_mw")
    trough = F.min(net).over(w)
    peak = F.max(F.when(F.col("hour").between(lo, hi), net)).over(w)
    return seasonal.select(
        "market_id",
        "year",
        "hour",
        "season",
        "avg_load_mw",
        "avg_wind_mw",
        "avg_solar_mw",
        "net_load_mw",
        trough.alias("season_min_net_load"),
        peak.alias("evening_peak_net_load"),
        (peak - trough).alias("duck_curve_depth_mw"),
    )


def depth_by_year(curve: DataFrame, season: str = "summer") -> DataFrame:
    """One duck-curve depth per market and year for a season, MW and GW."""
    d = (
        curve.where(F.col("season") == season)
        .groupBy("market_id", "year")
        .agg(F.max("duck_curve_depth_mw").alias("depth_mw"))
    )
    return d.withColumn("depth_gw", F.col("depth_mw") / 1000.0)
