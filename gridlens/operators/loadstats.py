"""Statistics of hourly load: peaks, exact and approximate quantiles,
top-k hours, range checks, hour coverage and scarcity counts.

Quantiles are computed without gathering a group's values in one buffer:
values are counted per order-preserving bin, which Spark pre-aggregates
map-side, and ranks come from running sums over those counts; only the
values inside the bins that hold the target ranks are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.numeric import round_half_even

GROUP = ("market_id", "year")


def value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct values per group with their counts and rank bounds.

    ``below`` counts values strictly smaller, ``upto`` values smaller or
    equal, ``n`` all non-NULL, non-NaN values of the group.
    """
    v = F.col(value)
    counts = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_c"))
    )
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    return (
        counts.withColumn("upto", F.sum("_c").over(ordered))
        .withColumn("n", F.sum("_c").over(whole))
        .withColumn("below", F.col("upto") - F.col("_c"))
        .withColumnRenamed("_c", "count")
    )


MANTISSA_BITS = 12


def order_bin(c) -> F.Column:
    """An order-preserving bin of a double: its sign, binary exponent and
    top ``MANTISSA_BITS`` mantissa bits.  Bins do not depend on the data, so
    binning needs no per-group statistics (and no join); a bin spans 1/4096
    of an octave."""
    a = F.abs(c)
    e0 = F.floor(F.log2(a))
    e = (
        F.when(a < F.pow(F.lit(2.0), e0), e0 - 1)
        .when(a >= F.pow(F.lit(2.0), e0 + 1), e0 + 1)
        .otherwise(e0)
    )
    scale = 1 << MANTISSA_BITS
    m = F.least(F.greatest(F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * scale), F.lit(0)), F.lit(scale - 1))
    key = (e + 1100) * scale + m + 1
    return F.when(c == 0, F.lit(0)).when(c > 0, key).otherwise(-key).cast("long")


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value: str, q: float, name: str = "quantile"
) -> DataFrame:
    """Exact quantile per group, interpolated linearly between the order
    statistics at position q * (n - 1) (0-based), like pandas and Spark's
    ``percentile``.

    Two levels keep every task bounded, even for a group holding a third of
    all rows: values are counted per order-preserving bin (pre-aggregated
    map-side), running sums over a group's bins locate the bin of each
    target rank, and only the values of those (at most two) bins per group
    are counted and ranked exactly.
    """
    v = F.col(value)
    d = df.where(v.isNotNull() & ~F.isnan(v)).select(*keys, v.cast("double").alias("_v"))
    d = d.withColumn("_bin", order_bin(F.col("_v")))
    hist = d.groupBy(*keys, "_bin").agg(F.count("*").alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    hist = (
        hist.withColumn("_upto", F.sum("_c").over(ordered))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
        .withColumn("_below", F.col("_upto") - F.col("_c"))
    )
    pos = F.lit(q) * (F.col("_n") - 1)
    k_lo, k_hi = F.floor(pos), F.ceil(pos)

    def holds(k):
        return (F.col("_below") <= k) & (k < F.col("_upto"))

    targets = hist.where(holds(k_lo) | holds(k_hi)).select(
        *keys, "_bin", "_below", k_lo.alias("_klo"), k_hi.alias("_khi"), (pos - k_lo).alias("_f")
    )
    cand = d.join(targets, [*keys, "_bin"], "inner")
    counts = cand.groupBy(*keys, "_bin", "_below", "_klo", "_khi", "_f", "_v").agg(F.count("*").alias("_c"))
    in_bin = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.col("_below") + F.sum("_c").over(in_bin)).withColumn(
        "_lo_rank", F.col("_upto") - F.col("_c")
    )

    def at(k):
        return F.max(F.when((F.col("_lo_rank") <= k) & (k < F.col("_upto")), F.col("_v")))

    out = ranked.groupBy(*keys).agg(
        at(F.col("_klo")).alias("_lo"), at(F.col("_khi")).alias("_hi"), F.max("_f").alias("_f")
    )
    return out.select(*keys, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_f")).alias(name))


def average_ranks(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` with the 1-based rank of ``value`` within its group, tied values
    sharing the mean of the ranks they span."""
    r = value_ranks(df, keys, value).select(
        *keys, value, (F.col("below") + (F.col("count") + 1) / 2.0).alias(name)
    )
    return df.join(r, [*keys, value], "left")


def annual_peak(system_load: DataFrame) -> DataFrame:
    return system_load.groupBy(*GROUP).agg(F.max("load_mw").alias("annual_peak_mw"))


def load_quantile(system_load: DataFrame, q: float = 0.10) -> DataFrame:
    """Exact interpolated quantile of hourly load per market and year."""
    return exact_quantile(system_load, GROUP, "load_mw", q, "p10_load_mw")


def load_quantiles_approx(
    system_load: DataFrame,
    qs: Sequence[float] = (0.01, 0.10, 0.50, 0.90, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per market and year from a mergeable sketch;
    the rank error is at most n / accuracy (0.01 % by default)."""
    agg = system_load.groupBy(*GROUP).agg(
        F.percentile_approx("load_mw", list(qs), accuracy).alias("_v")
    )
    return agg.select(
        *GROUP,
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
        ),
    )


def peak_hours_topk(system_load: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-load hours per market (ties broken by earlier time).

    Planned as a window group limit, so each task keeps only its local top k
    before the shuffle."""
    w = Window.partitionBy("market_id").orderBy(F.col("load_mw").desc(), F.col("datetime").asc())
    return (
        system_load.where(F.col("load_mw").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("market_id", "rank", "datetime", "load_mw")
    )


def load_range_check(system_load: DataFrame, lo: float = 0.0, hi: float = 90_000.0) -> DataFrame:
    v = F.col("load_mw")
    return system_load.groupBy("market_id").agg(
        F.min(v).alias("min_load"),
        F.max(v).alias("max_load"),
        F.avg(v).alias("avg_load"),
        F.count_if(v < lo).alias("negative_values"),
        F.count_if(v > hi).alias("extreme_values"),
    )


def load_hour_coverage(load: DataFrame) -> DataFrame:
    """Rows, distinct hours and repeated hours per market, zone and year."""
    out = load.groupBy("market_id", "zone", "year").agg(
        F.count("*").alias("n_rows"), F.count_distinct("datetime").alias("distinct_hours")
    )
    return out.withColumn("repeated_hours", F.col("n_rows") - F.col("distinct_hours"))


def with_annual_peak(system_load: DataFrame) -> DataFrame:
    """Rows with their market-year peak attached (aggregate, then join back,
    so a hot market-year is never windowed in one task)."""
    return system_load.join(annual_peak(system_load), list(GROUP), "inner")


def scarcity_ratio_sweep(
    system_load: DataFrame, ratios: Sequence[float] = (0.60, 0.80, 0.90, 0.95)
) -> DataFrame:
    """Scarcity hours per market-year for several ratios in one aggregate."""
    d = with_annual_peak(system_load)
    v, peak = F.col("load_mw"), F.col("annual_peak_mw")
    counts = d.groupBy(*GROUP).agg(
        F.count("*").alias("total_hours"),
        *[F.count_if(v >= F.lit(r) * peak).alias(f"_s{i}") for i, r in enumerate(ratios)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(float(r)).alias("ratio"), F.col(f"_s{i}").alias("scarcity_hours"))
            for i, r in enumerate(ratios)
        ]
    )
    out = counts.select(*GROUP, "total_hours", F.inline(rows))
    return out.select(
        *GROUP,
        "ratio",
        "total_hours",
        "scarcity_hours",
        round_half_even(F.col("scarcity_hours") * 100.0 / F.col("total_hours"), 2).alias(
            "scarcity_hours_pct"
        ),
    )
