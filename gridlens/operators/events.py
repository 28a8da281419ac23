"""The cold-event study: event demand against a same-hour baseline, and
capacity forced offline by outages during the event."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_WINDOW = (dt.datetime(2021, 2, 10), dt.datetime(2021, 2, 21))
FLAGGED_PERIOD = (dt.datetime(2021, 2, 11, 2), dt.datetime(2021, 2, 19, 12))


def _ts(value: dt.datetime):
    """A wall-clock literal as TIMESTAMP_NTZ, independent of the session zone."""
    return F.make_timestamp_ntz(
        F.lit(value.year),
        F.lit(value.month),
        F.lit(value.day),
        F.lit(value.hour),
        F.lit(value.minute),
        F.lit(value.second),
    )


def hourly_baseline(
    system_load: DataFrame, month: int = 2, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Mean load by hour of day over the baseline months, all days and years
    pooled; repeated hours count each time."""
    return (
        system_load.where((F.col("month") == month) & F.col("year").isin(*years))
        .groupBy("market_id", "hour")
        .agg(F.avg("load_mw").alias("baseline_load_mw"), F.count("*").alias("n"))
    )


def event_vs_baseline(
    event_load: DataFrame,
    baseline: DataFrame,
    window: tuple[dt.datetime, dt.datetime] = EVENT_WINDOW,
    flagged: tuple[dt.datetime, dt.datetime] = FLAGGED_PERIOD,
) -> DataFrame:
    """Hourly event demand per market against the baseline of its hour, with
    the surge, an outage-period flag and the period's extremes.

    The event window is half-open; the flagged period includes both ends.
    """
    ts = F.col("datetime")
    ev = event_load.where((ts >= _ts(window[0])) & (ts < _ts(window[1])))
    j = ev.join(baseline.select("market_id", "hour", "baseline_load_mw"), ["market_id", "hour"], "left")
    w = Window.partitionBy("market_id")
    demand = F.col("load_mw")
    return j.select(
        "market_id",
        "datetime",
        "year",
        "month",
        "day",
        "hour",
        demand.alias("demand_mw"),
        "baseline_load_mw",
        (demand - F.col("baseline_load_mw")).alias("demand_surge_mw"),
        ts.between(_ts(flagged[0]), _ts(flagged[1])).cast("int").alias("outage_period_flag"),
        F.max(demand).over(w).alias("peak_demand_in_period"),
        F.min(demand).over(w).alias("min_demand_in_period"),
        F.avg("baseline_load_mw").over(w).alias("avg_baseline"),
    )


def event_summary(event: DataFrame) -> DataFrame:
    """One line per market summarising the event."""
    d = F.col("demand_mw")
    peak_time = F.min_by(F.col("datetime"), F.struct((-d).alias("k"), F.col("datetime")))
    return event.groupBy("market_id").agg(
        F.max(d).alias("peak_demand_mw"),
        peak_time.alias("peak_time"),
        F.min(d).alias("min_demand_mw"),
        F.avg("baseline_load_mw").alias("avg_baseline_mw"),
        F.max("demand_surge_mw").alias("max_surge_mw"),
        F.sum("outage_period_flag").cast("long").alias("flagged_hours"),
        F.count("*").alias("event_rows"),
    )


def _active_in(outages: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    s, e = F.col("outage_start"), F.col("outage_end")
    return outages.where((s < _ts(end)) & (e.isNull() | (e > _ts(start))))


def outage_attribution(
    outages: DataFrame, window: tuple[dt.datetime, dt.datetime] = EVENT_WINDOW
) -> DataFrame:
    """Each fuel's share of the capacity offline during the window."""
    active = _active_in(outages, *window)
    per_fuel = active.groupBy("market_id", "fuel_type").agg(
        F.count("*").alias("n_outages"),
        (F.coalesce(F.sum("capacity_mw"), F.lit(0.0)) / 1000.0).alias("gw_offline"),
    )
    total = F.sum("gw_offline").over(Window.partitionBy("market_id"))
    return per_fuel.withColumn(
        "pct_of_offline", F.try_divide(F.col("gw_offline") * 100.0, total)
    )


_HOUR_US = 3_600_000_000


def outage_capacity_hourly(
    outages: DataFrame,
    markets: DataFrame,
    start: dt.datetime = EVENT_WINDOW[0],
    hours: int = 264,
    fuels: Sequence[str] = (),
) -> DataFrame:
    """Capacity offline in each hour of a window per market, and per fuel if ``fuels`` are given.

    An outage is active in hour h when it starts before h + 1 hour and has no
    end or ends after h.  Each outage is expanded to the hour indexes it
    covers inside the window (at most ``hours`` rows), the expansion is
    summed per market and hour, and the sums are laid on a full market x hour
    grid built with ``explode`` (no cross join).
    """
    w0 = _ts(start)
    end = start + dt.timedelta(hours=hours)
    active = _active_in(outages, start, end)
    ds = F.timestamp_diff("MICROSECOND", w0, F.col("outage_start")).cast("double")
    de = F.timestamp_diff("MICROSECOND", w0, F.col("outage_end")).cast("double")
    first = F.greatest(F.floor(ds / _HOUR_US), F.lit(0)).cast("int")
    last = F.least(
        F.coalesce(F.ceil(de / _HOUR_US) - 1, F.lit(hours - 1)), F.lit(hours - 1)
    ).cast("int")
    keys = ["market_id", *(["fuel_type"] if fuels else [])]
    expanded = active.select(
        *keys,
        "capacity_mw",
        F.explode(F.when(first <= last, F.sequence(first, last))).alias("idx"),
    )
    per_hour = expanded.groupBy(*keys, "idx").agg(
        F.count("*").alias("n_active"), F.sum("capacity_mw").alias("_mw")
    )
    grid = markets.select(
        "market_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("idx")
    ).distinct()
    if fuels:
        grid = grid.withColumn("fuel_type", F.explode(F.array(*map(F.lit, fuels))))
    j = grid.join(per_hour, [*keys, "idx"], "left")
    return j.select(
        *keys,
        F.timestamp_add("HOUR", F.col("idx"), w0).alias("hour_start"),
        F.coalesce(F.col("n_active"), F.lit(0)).cast("long").alias("n_active"),
        F.coalesce(F.col("_mw"), F.lit(0.0)).alias("offline_mw"),
    )


def outage_energy_lost(outages: DataFrame, years: Sequence[int] = (2015, 2024)) -> DataFrame:
    """Outage hours and energy lost per market, fuel and year; an outage's time is divided among the years it touches.

    Outages without an end are open: they last to the end of the last year, and are counted apart,
    since old reports without an end would swamp the rest.  An outage that ends before it starts is
    ignored, an unknown capacity loses nothing, and overlapping outages all count.
    """
    first, last = (_ts(dt.datetime(y, 1, 1)) for y in (years[0], years[1] + 1))
    start, end = F.greatest("outage_start", first), F.least(F.coalesce("outage_end", last), last)
    spans = outages.select("market_id", "fuel_type", "capacity_mw", F.col("outage_end").isNull().alias("open"), start.alias("start"), end.alias("end")).where("end > start")
    # The end is not part of an outage, so one that ends at New Year doesn't touch the new year.
    touched = F.sequence(F.year("start"), F.year(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))
    parts = spans.withColumn("year", F.explode(touched))
    new_year = [F.make_timestamp_ntz(F.col("year") + k, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)) for k in (0, 1)]
    micros = F.timestamp_diff("MICROSECOND", F.greatest("start", new_year[0]), F.least("end", new_year[1]))
    parts = parts.withColumn("hours", micros / 3.6e9).withColumn("mwh", F.coalesce("capacity_mw", F.lit(0.0)) * F.col("hours"))
    ended, still = ~F.col("open"), F.col("open")

    def total(column: str, kind: F.Column) -> F.Column:
        return F.sum(F.when(kind, F.col(column)).otherwise(0.0))

    return parts.groupBy("market_id", "fuel_type", "year").agg(
        F.count_if(ended).alias("n_outages"), total("hours", ended).alias("outage_hours"), total("mwh", ended).alias("lost_mwh"),
        F.count_if(still).alias("open_outages"), total("mwh", still).alias("open_lost_mwh"),
    )
