"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task sorts at most, if their number is known.
ROWS_A_TASK = 1_000_000


def deal(df: DataFrame, keys: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """Deal rows over tasks by ``keys``: over as many as the session sets, or more if ``n_rows`` asks for them."""
    n = (n_rows or 0) // ROWS_A_TASK
    more = n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys) if more else df.repartition(*keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    Planned as a ``row_number() = 1`` filter, which Spark turns into a
    window group limit that also runs before the shuffle, so repeated rows
    are thinned out map-side.  The shuffle is on all of ``keys``, so a hot
    market does not land in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def null_low_desc(c: Column) -> Column:
    """Descending order key where NULL and NaN sort last (count as lowest)."""
    return F.when(~F.isnan(c), c).desc_nulls_last()
