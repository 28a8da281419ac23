"""Data-quality checks, table inventories and pass/fail gates.

Each check is one grouped aggregate per table, so a whole report costs a
handful of scans, never one query per rule.  Gates record a verdict table
and never raise: a failed rule is data, not an exception.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.labels import FUEL_TYPES
from gridlens.functions.numeric import round_half_away


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table (NaN and sentinel text are
    values, not NULL)."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
        cells = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(agg.select(F.lit(name).alias("table_name"), F.inline(cells)))
    return _union(parts)


def share_sum_violations(generation: DataFrame, target: float = 100.0, tolerance: float = 2.0) -> DataFrame:
    """Market-months whose shares miss ``target`` by more than ``tolerance``
    (judged before rounding the reported total to 1 place)."""
    totals = generation.groupBy("market_id", "year", "month").agg(
        F.sum("pct_of_total_monthly").alias("_t")
    )
    return totals.where(F.abs(F.col("_t") - target) > tolerance).select(
        "market_id", "year", "month", round_half_away(F.col("_t"), 1).alias("total_pct")
    )


def year_coverage(generation: DataFrame) -> DataFrame:
    return generation.groupBy("market_id", "year").agg(
        F.count_distinct("month").alias("n_months"), F.count_distinct("fuel_type").alias("n_fuels")
    )


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table."""
    return _union(
        [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    )


def coverage_profile(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Earliest and latest time, rows and distinct years per table; dates
    count as midnight."""
    parts = []
    for name, (df, time_col) in tables.items():
        t = F.col(time_col).cast("timestamp_ntz")
        parts.append(
            df.agg(
                F.min(t).alias("earliest"),
                F.max(t).alias("latest"),
                F.count("*").alias("row_count"),
                F.count_distinct("year").alias("distinct_years"),
            ).select(F.lit(name).alias("table_name"), "earliest", "latest", "row_count", "distinct_years")
        )
    return _union(parts)


def distinct_values(generation: DataFrame, load: DataFrame) -> DataFrame:
    fuels = generation.select("market_id", F.lit("fuel").alias("kind"), F.col("fuel_type").alias("value"))
    zones = load.select("market_id", F.lit("zone").alias("kind"), F.col("zone").alias("value"))
    return fuels.distinct().unionByName(zones.distinct())


def _rules(df: DataFrame, keys: Sequence[str], rules: Mapping[str, F.Column]) -> DataFrame:
    """Rows of (keys, rule, passed) plus an ``overall`` rule; a missing value
    counts as a failure."""
    checks = [F.coalesce(c, F.lit(False)) for c in rules.values()]
    overall = reduce(lambda a, b: a & b, checks)
    cells = F.array(
        *[F.struct(F.lit(n).alias("rule"), c.alias("passed")) for n, c in zip(rules.keys(), checks)],
        F.struct(F.lit("overall").alias("rule"), overall.alias("passed")),
    )
    return df.select(*keys, F.inline(cells))


def ingestion_gate(
    generation: DataFrame,
    load: DataFrame,
    fuel_prices: DataFrame,
    event: DataFrame,
    markets: DataFrame,
    years: Sequence[int] = (2015, 2024),
    fuels: Sequence[str] = FUEL_TYPES,
    min_price_rows: int = 100,
    min_event_rows: int = 600,
) -> DataFrame:
    """Per market: the ingestion rules and an overall verdict."""
    lo, hi = years
    g = generation.groupBy("market_id").agg(
        F.min("year").alias("g_min"),
        F.max("year").alias("g_max"),
        F.array_sort(F.collect_set("fuel_type")).alias("g_fuels"),
        F.count_if(F.col("generation_mwh").isNull()).alias("g_nulls"),
    )
    ld = load.groupBy("market_id").agg(
        F.count_distinct("year").alias("l_years"), F.min("year").alias("l_min"), F.max("year").alias("l_max")
    )
    p = fuel_prices.groupBy("hub_code").agg(F.count("*").alias("p_rows"))
    ev = event.where(F.col("slice") == "event").groupBy("market_id").agg(F.count("*").alias("e_rows"))
    m = (
        markets.select("market_id", "hub_code")
        .join(g, "market_id", "left")
        .join(ld, "market_id", "left")
        .join(p, "hub_code", "left")
        .join(ev, "market_id", "left")
    )
    want = F.array(*[F.lit(f) for f in sorted(fuels)])
    rules = {
        "generation_year_range": (F.col("g_min") == lo) & (F.col("g_max") == hi),
        "all_fuel_types": F.col("g_fuels") == want,
        "no_null_generation": F.col("g_min").isNotNull() & (F.col("g_nulls") == 0),
        "load_year_coverage": (F.col("l_years") == hi - lo + 1) & (F.col("l_min") == lo) & (F.col("l_max") == hi),
        "gas_prices_loaded": F.col("hub_code").isNotNull() & (F.col("p_rows") > min_price_rows),
        "event_data_loaded": F.col("e_rows") > min_event_rows,
    }
    return _rules(m, ["market_id"], rules)


def analysis_gate(
    mix: DataFrame,
    share: DataFrame,
    prices: DataFrame,
    event: DataFrame,
    curve: DataFrame,
    annual_share: DataFrame,
    markets: DataFrame,
    exports: Mapping[str, int],
    years: Sequence[int] = (2015, 2024),
    depth_years: Sequence[int] = (2019, 2024),
    min_prices: int = 50,
    min_peak_mw: float = 60_000.0,
    min_exports: int = 4,
    views_published: bool = False,
) -> DataFrame:
    """Per market: thirteen rules on the analysis results (five non-empty
    outputs, ten years, seven fuels, growing renewable share, enough priced
    months, an event peak above ``min_peak_mw``, a deeper summer duck curve,
    written exports, published views) and an overall verdict.  ``exports`` gives the
    number of rows in each written export."""
    lo, hi = years
    d0, d1 = depth_years

    def counts(df, name):
        return df.groupBy("market_id").agg(F.count("*").alias(name))

    a = annual_share.groupBy("market_id").agg(
        F.max_by("renewable_pct", "year").alias("_last"), F.min_by("renewable_pct", "year").alias("_first")
    )
    mx = mix.groupBy("market_id").agg(
        F.count_distinct("year").alias("_years"), F.count_distinct("fuel_type").alias("_fuels"), F.count("*").alias("_mix")
    )
    ev = event.groupBy("market_id").agg(F.max("demand_mw").alias("_peak"), F.count("*").alias("_ev"))
    depth = F.when(F.col("season") == "summer", F.col("duck_curve_depth_mw"))
    dp = curve.groupBy("market_id").agg(
        F.max(F.when(F.col("year") == d0, depth)).alias("_d0"),
        F.max(F.when(F.col("year") == d1, depth)).alias("_d1"),
        F.count("*").alias("_curve"),
    )
    m = markets.select("market_id")
    for part in (mx, counts(share, "_share"), counts(prices, "_prices"), ev, dp, a):
        m = m.join(part, "market_id", "left")
    rules = {
        "mix_not_empty": F.col("_mix") > 0,
        "share_not_empty": F.col("_share") > 0,
        "prices_not_empty": F.col("_prices") > 0,
        "event_not_empty": F.col("_ev") > 0,
        "duck_curve_not_empty": F.col("_curve") > 0,
        "ten_years": F.col("_years") == hi - lo + 1,
        "seven_fuels": F.col("_fuels") == len(FUEL_TYPES),
        "renewable_share_grew": F.col("_last") > F.col("_first"),
        "enough_gas_prices": F.col("_prices") > min_prices,
        "event_peak_above_threshold": F.col("_peak") > min_peak_mw,
        "summer_depth_grew": F.col("_d1") > F.col("_d0"),
        "exports_written": F.lit(sum(n > 0 for n in exports.values()) >= min_exports),
        "views_published": F.lit(bool(views_published)),
    }
    return _rules(m, ["market_id"], rules)
