"""Comparison of all rows that share a key, whatever the size of the largest group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.plans.store import new_run_dir, write_table


def tiled(rows: DataFrame, key: str, row: Column, most: int, *order: str) -> DataFrame:
    """``rows`` dealt and sorted by ``key`` and ``tile``, in which rows are to be compared, and by ``order``.

    A group of more than ``most`` rows is split into parts of about that many by a
    hash of ``row``, which tells its rows apart. Each part has a tile, and each two
    parts have one where only rows with different ``part`` are to be compared; elsewhere
    that column is -1. So any two rows of a group meet once, and no task gets a whole large group.
    """
    large = rows.groupBy(key).count().where(F.col("count") > most)
    # Stored, so that its size is known when the join is planned.
    large = write_table(large.select(key, F.ceil(F.col("count") / most).cast("int").alias("parts")), f"{new_run_dir(rows.sparkSession)}/large")
    whole = F.col("parts").isNull()
    own = F.pmod(F.xxhash64(row), F.col("parts")).cast("int")
    dealt = rows.join(large, key, "left").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.when(whole, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
    tile = F.when(whole, 0).otherwise(F.least("own", "other").cast("bigint") * F.col("parts") + F.greatest("own", "other"))
    part = F.when(whole | (F.col("own") == F.col("other")), -1).otherwise(F.col("own"))
    dealt = dealt.withColumns({"tile": tile.cast("bigint"), "part": part}).drop("parts", "own", "other")
    return dealt.repartition(key, "tile").sortWithinPartitions(key, "tile", *order)


def groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """Whole groups of equal ``key`` and ``tile`` in turn, from batches sorted by both.

    Groups follow each other in one table until it has ``least`` rows.
    """
    kept: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        pairs = [batch.column(key), batch.column("tile")]
        cuts = pc.or_(*[pc.not_equal(c[1:], c[:-1]) for c in pairs]).to_numpy(zero_copy_only=False).nonzero()[0] + 1
        if kept and any(kept[-1].column(n)[-1] != c[0] for n, c in zip((key, "tile"), pairs)):
            cuts = np.r_[0, cuts]
        start = 0
        for cut in cuts.tolist():
            if rows + cut - start >= least:
                yield pa.Table.from_batches([*kept, batch.slice(start, cut - start)])
                kept, rows, start = [], 0, cut
        kept.append(batch.slice(start))
        rows += batch.num_rows - start
    if kept:
        yield pa.Table.from_batches(kept)
