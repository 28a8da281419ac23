"""Hourly load series without gaps, and what planners derive from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MW = "decimal(20, 9)"


def hour_start() -> Column:
    """Start of the hour that ends at ``datetime``; its year and month are those of the hour."""
    return F.expr("datetime - INTERVAL 1 HOUR")


def fill_hours(load: DataFrame, longest: int = 6) -> DataFrame:
    """One load per market, zone and hour, with gaps of up to ``longest`` hours filled along a straight line.

    Repeated hours give their mean.  Longer gaps stay missing, as does the time before the first
    and after the last hour.  A window holds the hours of one zone, which the calendar
    bounds (8,784 a year), however many readings the hours had.
    """
    # An hour lies in one month, so rows that are dealt by month need no other shuffle to become hours.
    month = [c for c in ("year", "month") if c in load.columns]
    hours = load.groupBy("market_id", "zone", *month, "datetime").agg(F.avg("load_mw").alias("load_mw"))
    following = Window.partitionBy("market_id", "zone").orderBy("datetime")
    hours = hours.withColumns({"next_mw": F.lead("load_mw").over(following), "next": F.lead("datetime").over(following)})
    hours = hours.withColumn("apart", F.timestamp_diff("HOUR", "datetime", "next"))
    steps = F.when(F.col("apart") <= longest + 1, F.col("apart")).otherwise(1)
    hours = hours.withColumn("step", F.explode(F.sequence(F.lit(0), (steps - 1).cast("int"))))
    filled = F.col("step") > 0
    between = F.col("load_mw") + (F.col("next_mw") - F.col("load_mw")) * F.col("step") / F.col("apart")
    return hours.select(
        "market_id", "zone", F.timestamp_add("HOUR", "step", "datetime").alias("datetime"),
        F.when(filled, between).otherwise(F.col("load_mw")).alias("load_mw"), filled.alias("filled"),
    )


def coincident_peak_shares(series: DataFrame, months: Sequence[int] = (6, 7, 8, 9)) -> DataFrame:
    """Each zone's mean load and share of demand in the hours in which its market peaks, one for each of ``months``.

    The earliest of equally high hours counts.  A zone without a load in a peak hour is averaged over the others.
    """
    hours = series.withColumns({"year": F.year(hour_start()), "month": F.month(hour_start())}).where(F.col("month").isin(*months))
    total = F.col("zone") == "TOTAL"
    highest = F.min(F.struct(-F.col("load_mw"), "datetime"))["datetime"]
    peaks = hours.where(total).groupBy("market_id", "year", "month").agg(highest.alias("datetime")).select("market_id", "datetime")
    zones = hours.where(~total).join(peaks, ["market_id", "datetime"]).groupBy("market_id", "year", "zone").agg(F.count("*").alias("n_peaks"), F.avg("load_mw").alias("coincident_mw"))
    whole = F.sum("coincident_mw").over(Window.partitionBy("market_id", "year"))
    return zones.withColumn("share_pct", F.try_divide(100 * F.col("coincident_mw"), whole))


def offline_capacity(hours: DataFrame, outages: DataFrame) -> DataFrame:
    """``hours`` (one row per market and hour's end) with ``offline_mw``, the capacity of the outages that touch the hour.

    Outages without an end, or that end no later than they start, are ignored: old reports that
    nobody closed would swamp the rest.  An outage adds its capacity in the first hour it touches and takes it
    away after the last, so long ones cost no more than short ones.  Changes are summed by hour first,
    so the running sum over a market sees at most two rows an hour; decimals cancel exactly.
    """
    closed = outages.where("outage_end > outage_start").withColumn("mw", F.coalesce(F.col("capacity_mw").try_cast(MW), F.lit(0).cast(MW)))

    def whole_hour(time: Column, later: int) -> Column:
        # date_trunc would pass through the session's time zone and its clock changes.
        first = F.expr("TIMESTAMP_NTZ '0001-01-01'")
        return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", first, time) + later, first)

    begins, over = whole_hour(F.col("outage_start"), 1), whole_hour(F.expr("outage_end - INTERVAL 1 MICROSECOND"), 2)
    both = F.array(F.struct(begins.alias("datetime"), F.col("mw").alias("change")), F.struct(over.alias("datetime"), (-F.col("mw")).alias("change")))
    changes = closed.select("market_id", F.inline(both)).groupBy("market_id", "datetime").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("market_id").orderBy("datetime").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = hours.withColumn("of_load", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    rows = rows.withColumn("offline_mw", F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("double"))
    return rows.where("of_load").select(*hours.columns, "offline_mw")


def outages_by_demand_level(series: DataFrame, outages: DataFrame) -> DataFrame:
    """Capacity offline at each tenth of the year's highest load, from the market totals in ``series``."""
    total = series.where("zone = 'TOTAL'").select("market_id", "datetime", "load_mw")
    hours = offline_capacity(total, outages).withColumn("year", F.year(hour_start()))
    peak = F.max("load_mw").over(Window.partitionBy("market_id", "year"))
    level = F.least(F.floor(F.try_divide(10 * F.col("load_mw"), peak)), F.lit(9)).cast("int")
    return hours.withColumn("level", level).groupBy("market_id", "level").agg(
        F.count("*").alias("n_hours"), F.avg("offline_mw").alias("avg_offline_mw"), F.max("offline_mw").alias("max_offline_mw"),
        F.try_divide(100 * F.sum("offline_mw"), F.sum("load_mw")).alias("offline_pct"),
    )
