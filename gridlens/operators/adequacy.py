"""Revenue-adequacy indicators: scarcity hours near the annual peak,
curtailment pressure in spring, their composite index, its first negative
year and its projection onto forecast renewable shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import SPRING_MONTHS
from gridlens.functions.numeric import round_half_even
from gridlens.operators.loadstats import GROUP, load_quantile, with_annual_peak


def scarcity_hours(system_load: DataFrame, annual_share: DataFrame, ratio: float = 0.90) -> DataFrame:
    """Per market-year: hours at or above ``ratio`` x the annual peak."""
    d = with_annual_peak(system_load)
    v = F.col("load_mw")
    agg = d.groupBy(*GROUP).agg(
        F.count("*").alias("total_hours"),
        F.count_if(v >= F.lit(ratio) * F.col("annual_peak_mw")).alias("scarcity_hours"),
        F.max("annual_peak_mw").alias("annual_peak_mw"),
        F.avg(v).alias("avg_load_mw"),
    )
    pct = round_half_even(F.col("scarcity_hours") * 100.0 / F.col("total_hours"), 2)
    share = annual_share.select(*GROUP, "renewable_pct")
    return agg.withColumn("scarcity_hours_pct", pct).join(share, list(GROUP), "inner").select(
        *GROUP,
        "total_hours",
        "scarcity_hours",
        "annual_peak_mw",
        "avg_load_mw",
        "scarcity_hours_pct",
        "renewable_pct",
    )


def curtailment_pressure(
    system_load: DataFrame,
    annual_share: DataFrame,
    q: float = 0.10,
    months: Sequence[int] = SPRING_MONTHS,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Per market-year: spring hours at or below the whole year's quantile."""
    thr = thresholds if thresholds is not None else load_quantile(system_load, q)
    d = system_load.join(thr.withColumnRenamed(thr.columns[-1], "_thr"), list(GROUP), "inner")
    spring = F.col("month").isin(*months)
    agg = d.groupBy(*GROUP).agg(
        F.count_if(spring & (F.col("load_mw") <= F.col("_thr"))).alias("curtailment_risk_hours"),
        F.count_if(spring).alias("total_spring_hours"),
    )
    pct = round_half_even(
        F.try_divide(F.col("curtailment_risk_hours") * 100.0, F.col("total_spring_hours")), 2
    )
    share = annual_share.select(*GROUP, "renewable_pct")
    return agg.withColumn("curtailment_risk_pct", pct).join(share, list(GROUP), "inner").select(
        *GROUP, "curtailment_risk_hours", "total_spring_hours", "curtailment_risk_pct", "renewable_pct"
    )


def revenue_adequacy_index(
    scarcity: DataFrame,
    curtailment: DataFrame,
    baseline_years: Sequence[int] = (2015, 2016, 2017),
) -> DataFrame:
    """Scarcity hours over their baseline mean minus the (rounded) curtailment
    percent over its baseline mean, rounded half-to-even to 3 places."""
    c = curtailment.select(*GROUP, "curtailment_risk_hours", "curtailment_risk_pct")
    j = scarcity.join(c, list(GROUP), "inner")
    w = Window.partitionBy("market_id")
    base = F.col("year").isin(*baseline_years)
    base_s = F.avg(F.when(base, F.col("scarcity_hours"))).over(w)
    base_c = F.avg(F.when(base, F.col("curtailment_risk_pct"))).over(w)
    si = F.try_divide(F.col("scarcity_hours").cast("double"), base_s)
    ci = F.try_divide(F.col("curtailment_risk_pct"), base_c)
    return j.select(
        *scarcity.columns,
        "curtailment_risk_hours",
        "curtailment_risk_pct",
        si.alias("scarcity_index"),
        ci.alias("curtailment_index"),
        round_half_even(si - ci, 3).alias("revenue_adequacy_index"),
    )


def index_first_crossing(index: DataFrame) -> DataFrame:
    """First year the index is negative (not a change of sign), else the
    latest year, with that year's index and renewable share."""
    d = index.where(F.col("revenue_adequacy_index").isNotNull())
    rec = F.struct("year", "revenue_adequacy_index", "renewable_pct")
    out = d.groupBy("market_id").agg(
        F.min(F.when(F.col("revenue_adequacy_index") < 0, rec)).alias("_neg"),
        F.max(rec).alias("_last"),
    )
    chosen = F.coalesce(F.col("_neg"), F.col("_last"))
    return out.select(
        "market_id",
        F.col("_neg").isNotNull().alias("turned_negative"),
        chosen["year"].alias("year"),
        chosen["revenue_adequacy_index"].alias("revenue_adequacy_index"),
        chosen["renewable_pct"].alias("renewable_pct"),
    )


def adequacy_projection(
    index: DataFrame,
    forecast: DataFrame,
    threshold: float = -0.5,
    value: str = "forecast_pct",
) -> DataFrame:
    """Regress the index on renewable share per market, apply the line to the
    annual mean forecast share of each year after the index's last year, and
    report the first year at or below ``threshold``."""
    d = index.where(F.col("revenue_adequacy_index").isNotNull() & F.col("renewable_pct").isNotNull())
    y, x = F.col("revenue_adequacy_index"), F.col("renewable_pct")
    fit = (
        d.groupBy("market_id")
        .agg(
            F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)).alias("slope"),
            F.regr_avgy(y, x).alias("_ybar"),
            F.regr_avgx(y, x).alias("_xbar"),
            F.regr_count(y, x).alias("_n"),
        )
        .where((F.col("_n") >= 2) & F.col("slope").isNotNull())
        .withColumn("intercept", F.col("_ybar") - F.col("slope") * F.col("_xbar"))
    )
    last = index.groupBy("market_id").agg(F.max("year").alias("_last_year"))
    annual = (
        forecast.withColumn("year", F.year("date"))
        .groupBy("market_id", "year")
        .agg(F.avg(value).alias("forecast_pct"))
    )
    future = annual.join(last, "market_id", "inner").where(F.col("year") > F.col("_last_year"))
    proj = future.join(fit.select("market_id", "slope", "intercept"), "market_id", "inner").withColumn(
        "projected_rai", F.col("intercept") + F.col("slope") * F.col("forecast_pct")
    )
    w = Window.partitionBy("market_id")
    first = F.min(F.when(F.col("projected_rai") <= threshold, F.col("year"))).over(w)
    return proj.select(
        "market_id", "year", "forecast_pct", "projected_rai", first.cast("int").alias("threshold_year")
    )


def _runs(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
    """``rows`` with ``run``, equal for those of ``keys`` that each begin an hour after the one before ends."""
    in_time = Window.partitionBy(*keys).orderBy(first)
    follows = F.col(first) == F.lag(last).over(in_time) + F.expr("INTERVAL 1 HOUR")
    return rows.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("_new").over(in_time)).drop("_new")


def scarcity_episodes(system_load: DataFrame, ratio: float = 0.90) -> DataFrame:
    """Unbroken runs of hours with a load of at least ``ratio`` times the year's peak, per market.

    Repeated hours count once, with their greatest load.  Hours are joined within a year first,
    where their threshold is known, and then across New Year, so no task holds all hours of a market.
    ``excess_mwh`` is the energy above the thresholds.
    """
    year = Window.partitionBy("market_id", "year")
    hours = system_load.groupBy("market_id", F.year("datetime").alias("year"), "datetime").agg(F.max("load_mw").alias("load_mw"))
    scarce = hours.withColumn("threshold", F.max("load_mw").over(year) * ratio).where("load_mw >= threshold")
    parts = _runs(scarce, ["market_id", "year"], "datetime", "datetime").groupBy("market_id", "year", "run").agg(
        F.min("datetime").alias("episode_start"), F.max("datetime").alias("episode_end"), F.count("*").alias("n_hours"),
        F.max("load_mw").alias("peak_mw"), F.sum(F.col("load_mw") - F.col("threshold")).alias("excess_mwh"),
    )
    return _runs(parts, ["market_id"], "episode_start", "episode_end").groupBy("market_id", "run").agg(
        F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"), F.sum("n_hours").alias("n_hours"),
        F.max("peak_mw").alias("peak_mw"), F.sum("excess_mwh").alias("excess_mwh"),
    ).drop("run")
