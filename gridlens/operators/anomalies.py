"""Hourly load readings far out of line with their surroundings, such as tenfold spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTOR = 3.0


def judge_load(load: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Load rows with ``typical_mw`` and ``kind``, which is NULL for a row in line.

    The typical load is the exact median of the loads above 0 of a market, zone and month.
    A row is ``high`` above ``factor`` times that, and ``low`` below it divided by ``factor`` or
    where a month has no load above 0.  One window holds the hours of one such month, so no task grows with a market's history.
    """
    month = Window.partitionBy("market_id", "zone", "year", "month")
    judged = load.withColumn("typical_mw", F.percentile(F.when(F.col("load_mw") > 0, F.col("load_mw")), F.lit(0.5)).over(month))
    low = F.col("typical_mw").isNull() | (F.col("load_mw") < F.col("typical_mw") / factor)
    return judged.withColumn("kind", F.when(F.col("load_mw") > factor * F.col("typical_mw"), "high").when(low, "low"))


def without_anomalies(load: DataFrame, factor: float = FACTOR) -> DataFrame:
    return judge_load(load, factor).where("kind is null").select(*load.columns)
