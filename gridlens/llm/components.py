"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.plans.store import new_run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has bigint columns ``a`` and ``b``. Each pass attaches the larger
    neighbours of a node, then the smaller ones, to its smallest neighbour,
    until every component is a star. A pass is written as a table, so a lost
    executor costs one pass at most. Null ends and self links are ignored.
    Returns ``node, component``; a node without links to others has no row.
    """
    folder = new_run_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, turn = write_table(pairs, f"{folder}/links-0"), None, 0
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before and state[0]:
        before, turn = state, turn + 1
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = write_table(smaller.distinct(), f"{folder}/links-{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
