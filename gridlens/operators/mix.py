"""Fuel mix and renewable share.

Renewable means wind plus solar; hydro is not counted.  Shares are rounded
half away from zero to 3 places, and year-over-year comparisons count rows
(12 rows earlier), unless the calendar variant is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import days_in_month, month_start
from gridlens.functions.labels import FUEL_TYPES
from gridlens.functions.numeric import round_half_away, safe_divide
from gridlens.functions.stats import pearson_from_moments

KEYS = ("market_id",)


def _pct(part, total, places: int = 3):
    return round_half_away(safe_divide(F.col(part) * 100.0, F.col(total)), places)


def monthly_generation_mix(generation: DataFrame, lag_rows: int = 12) -> DataFrame:
    """Share of each fuel in each market-month, with the share ``lag_rows``
    rows earlier for the same fuel, its change and a trailing mean over up to
    ``lag_rows`` rows."""
    per_fuel = generation.groupBy("market_id", "year", "month", "fuel_type").agg(
        F.sum("generation_mwh").alias("generation_mwh")
    )
    total = F.sum("generation_mwh").over(Window.partitionBy("market_id", "year", "month"))
    with_share = per_fuel.withColumn("total_generation_mwh", total).withColumn(
        "pct_share", _pct("generation_mwh", "total_generation_mwh")
    )
    series = Window.partitionBy("market_id", "fuel_type").orderBy("year", "month")
    prior = F.lag("pct_share", lag_rows).over(series)
    rolling = F.avg("pct_share").over(series.rowsBetween(-(lag_rows - 1), 0))
    return with_share.select(
        "market_id",
        "year",
        "month",
        month_start("year", "month").alias("month_date"),
        "fuel_type",
        "generation_mwh",
        "total_generation_mwh",
        "pct_share",
        prior.alias("pct_share_prior_year"),
        (F.col("pct_share") - prior).alias("yoy_change_ppts"),
        rolling.alias("rolling_12m_avg_pct"),
    )


def renewable_share_monthly(mix: DataFrame, lag_rows: int = 12) -> DataFrame:
    """Monthly renewable penetration per market with its components and the
    change from ``lag_rows`` rows earlier."""
    fuel = F.col("fuel_type")
    mwh = F.col("generation_mwh")

    def fuel_sum(*names):
        return F.coalesce(F.sum(F.when(fuel.isin(*names), mwh)), F.lit(0.0))

    monthly = mix.groupBy("market_id", "year", "month").agg(
        F.max("total_generation_mwh").alias("total_generation_mwh"),
        fuel_sum("wind", "solar").alias("renewable_mwh"),
        fuel_sum("wind").alias("wind_mwh"),
        fuel_sum("solar").alias("solar_mwh"),
        fuel_sum("natural_gas").alias("gas_mwh"),
        fuel_sum("coal").alias("coal_mwh"),
    )
    series = Window.partitionBy("market_id").orderBy("year", "month")
    share = _pct("renewable_mwh", "total_generation_mwh")
    with_pct = monthly.withColumn("renewable_pct", share)
    prior = F.lag("renewable_pct", lag_rows).over(series)
    return with_pct.select(
        "market_id",
        "year",
        "month",
        month_start("year", "month").alias("month_date"),
        "total_generation_mwh",
        "renewable_mwh",
        "wind_mwh",
        "solar_mwh",
        "gas_mwh",
        "coal_mwh",
        "renewable_pct",
        _pct("solar_mwh", "total_generation_mwh").alias("solar_pct"),
        _pct("wind_mwh", "total_generation_mwh").alias("wind_pct"),
        prior.alias("renewable_pct_prior_year"),
        (F.col("renewable_pct") - prior).alias("renewable_yoy_change"),
    )


def generation_pivot(generation: DataFrame, fuels: Sequence[str] = FUEL_TYPES) -> DataFrame:
    """One row per market-month, one MWh column per fuel, absent fuels 0."""
    wide = generation.groupBy("market_id", "date").pivot("fuel_type", list(fuels)).agg(
        F.sum("generation_mwh")
    )
    return wide.select(
        "market_id", "date", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in fuels]
    )


def annual_renewable_share(share: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly renewable shares per market-year."""
    return share.groupBy("market_id", "year").agg(
        F.avg("renewable_pct").alias("renewable_pct"),
        F.count("renewable_pct").alias("n_months"),
    )


def period_comparison(mix: DataFrame, year_a: int = 2015, year_b: int = 2024) -> DataFrame:
    """Per market and fuel: mean monthly share and TWh in two years."""
    y = F.col("year")
    d = mix.where(y.isin(year_a, year_b))
    out = d.groupBy("market_id", "fuel_type").agg(
        F.avg(F.when(y == year_a, F.col("pct_share"))).alias("share_a"),
        F.avg(F.when(y == year_b, F.col("pct_share"))).alias("share_b"),
        (F.sum(F.when(y == year_a, F.col("generation_mwh"))) / 1e6).alias("twh_a"),
        (F.sum(F.when(y == year_b, F.col("generation_mwh"))) / 1e6).alias("twh_b"),
    )
    return out.select(
        "market_id",
        "fuel_type",
        "share_a",
        "share_b",
        (F.col("share_b") - F.col("share_a")).alias("change_ppts"),
        "twh_a",
        "twh_b",
    )


def fuel_growth(
    generation: DataFrame,
    markets: DataFrame,
    fuel: str = "solar",
    year_a: int = 2019,
    year_b: int = 2024,
) -> DataFrame:
    """Growth of a fuel's annual energy per market between two years; every
    market of ``markets`` gets a row."""
    y = F.col("year")
    g = (
        generation.where((F.col("fuel_type") == fuel) & y.isin(year_a, year_b))
        .groupBy("market_id")
        .agg(
            F.sum(F.when(y == year_a, F.col("generation_mwh"))).alias("a"),
            F.sum(F.when(y == year_b, F.col("generation_mwh"))).alias("b"),
        )
    )
    out = markets.select("market_id").distinct().join(g, "market_id", "left")
    a = F.coalesce(F.col("a"), F.lit(0.0))
    b = F.coalesce(F.col("b"), F.lit(0.0))
    return out.select(
        "market_id",
        a.alias("mwh_a"),
        b.alias("mwh_b"),
        (b - a).alias("change_mwh"),
        F.when(a != 0, (F.try_divide(b, a) - 1.0) * 100.0).alias("growth_pct"),
    )


def month_index(year, month, base_year: int = 2015):
    return (F.col(year) - base_year) * 12 + F.col(month)


def linear_trend(share: DataFrame, value: str = "renewable_pct", base_year: int = 2015) -> DataFrame:
    """Least-squares line of the monthly share on the month index
    t = (year - base_year) * 12 + month, per market."""
    d = share.where(F.col(value).isNotNull()).withColumn(
        "_t", month_index("year", "month", base_year).cast("double")
    )
    y, t = F.col(value), F.col("_t")
    slope = F.try_divide(F.regr_sxy(y, t), F.regr_sxx(y, t))
    fit = d.groupBy("market_id").agg(
        F.count("*").alias("n"),
        slope.alias("slope"),
        F.regr_avgy(y, t).alias("_ybar"),
        F.regr_avgx(y, t).alias("_tbar"),
        pearson_from_moments(y, t).alias("_r"),
    )
    return fit.select(
        "market_id",
        "n",
        "slope",
        (F.col("_ybar") - F.col("slope") * F.col("_tbar")).alias("intercept"),
        (F.col("slope") * 12.0).alias("slope_per_year"),
        (F.col("_r") * F.col("_r")).alias("r2"),
    )


def record_month(share: DataFrame, value: str = "renewable_pct") -> DataFrame:
    """The month with the largest share per market; the earliest wins ties."""
    v = F.col(value)
    best = F.min_by(
        F.struct("year", "month", v.alias(value)),
        F.struct((-v).alias("k"), F.col("year"), F.col("month")),
    )
    return (
        share.where(v.isNotNull())
        .groupBy("market_id")
        .agg(best.alias("_best"))
        .select("market_id", "_best.year", "_best.month", f"_best.{value}")
    )


def share_first_crossing(share: DataFrame, threshold: float = 50.0, value: str = "renewable_pct") -> DataFrame:
    """First month whose share reaches ``threshold``, and the best share."""
    v = F.col(value)
    hit = v >= threshold
    first = F.min(F.when(hit, F.struct("year", "month")))
    out = share.groupBy("market_id").agg(
        F.coalesce(F.bool_or(hit), F.lit(False)).alias("crossed"),
        first.alias("_first"),
        F.max(v).alias("max_renewable_pct"),
    )
    return out.select(
        "market_id",
        "crossed",
        F.col("_first.year").alias("first_year"),
        F.col("_first.month").alias("first_month"),
        "max_renewable_pct",
    )


def describe_columns(
    df: DataFrame,
    columns: Sequence[str] = ("renewable_pct", "wind_pct", "solar_pct"),
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per
    key and column, over non-NULL values."""
    long = df.select(
        *keys,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ),
    ).where(F.col("v").isNotNull())
    v = F.col("v")
    return long.groupBy(*keys, "column_name").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("p25"),
        F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"),
        F.max(v).alias("max"),
    )


def generation_mix_calendar_yoy(mix: DataFrame) -> DataFrame:
    """Each fuel share against the same calendar month a year earlier, so a
    missing month cannot shift the comparison."""
    cur = mix.select("market_id", "year", "month", "fuel_type", "pct_share")
    prev = mix.select(
        "market_id",
        (F.col("year") + 1).alias("year"),
        "month",
        "fuel_type",
        F.col("pct_share").alias("pct_share_prior_year"),
    )
    j = cur.join(prev, ["market_id", "year", "month", "fuel_type"], "left")
    return j.select(
        "market_id",
        "year",
        "month",
        "fuel_type",
        "pct_share",
        "pct_share_prior_year",
        (F.col("pct_share") - F.col("pct_share_prior_year")).alias("yoy_change_ppts"),
    )


def fuel_distribution(generation: DataFrame) -> DataFrame:
    """Per market and fuel: months reported, TWh and mean monthly share."""
    return generation.groupBy("market_id", "fuel_type").agg(
        F.count("*").alias("months"),
        round_half_away(F.sum("generation_mwh") / 1e6, 2).alias("total_twh"),
        round_half_away(F.avg("pct_of_total_monthly"), 2).alias("avg_monthly_share_pct"),
    )


def period_end_value(share: DataFrame, value: str = "renewable_pct") -> DataFrame:
    """Value in the last reported month of each market-year."""
    last = F.max(F.struct(F.col("month"), F.col(value).alias("v")))
    return (
        share.groupBy("market_id", "year")
        .agg(last.alias("_l"))
        .select("market_id", "year", F.col("_l.month").alias("month"), F.col("_l.v").alias(value))
    )


def energy_to_avg_power(generation: DataFrame, fuels: Sequence[str] = ("wind", "solar")) -> DataFrame:
    """Monthly energy of each fuel as average MW over the month's hours
    (24 x days in the month, leap-aware, DST ignored); 0 when absent."""
    hours = days_in_month(F.col("year"), F.col("month")) * 24
    aggs = [
        F.coalesce(F.sum(F.when(F.col("fuel_type") == f, F.col("generation_mwh"))), F.lit(0.0)).alias(f)
        for f in fuels
    ]
    monthly = generation.groupBy("market_id", "year", "month").agg(*aggs)
    return monthly.select(
        "market_id", "year", "month", *[(F.col(f) / hours).alias(f"avg_{f}_mw") for f in fuels]
    )
