"""Near-duplicate groups of embeddings by random-hyperplane signs.

In each of several tables, a vector's key says on which side of some random
hyperplanes it lies. Vectors with a small angle between them are likely to share a
key in some table; those that do are compared. There are as many tables as
it takes to find a pair just at the threshold with the wanted chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.tiles import groups, tiled
from gridlens.plans.store import new_run_dir, write_table

#: About how many vectors share a key, and how many rows are compared in one piece at most.
GROUP, TILE = 1024, 4096
SEED = 20


def tables_and_planes(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """How many tables, and hyperplanes in each, suit ``n`` vectors."""
    planes = max(6, math.ceil(math.log2(max(n, 1) / GROUP)))
    shared = (1 - math.acos(cosine) / math.pi) ** planes
    return math.ceil(math.log(1 - recall) / math.log(1 - shared)), planes


def signs(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """A number for each vector and table: the signs towards the table's hyperplanes."""
    normals = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return sides @ (1 << np.arange(planes))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links_within(vectors: np.ndarray, keys: np.ndarray, table: int, part: np.ndarray, sizes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare all vectors of a group: for each, the number of vectors it is linked to, and the first of those it reaches.

    ``sizes`` says how many equal vectors each row stands for. Links between vectors that
    share the key of an earlier table are left to that table, and those within a part to another tile.
    """
    n = len(vectors)
    counts, label = np.zeros(n, dtype=np.int64), np.arange(n)
    step = max(1, (1 << 20) // n)
    for start in range(0, n, step):
        near = vectors[start : start + step] @ vectors[start:].T >= cosine
        a, b = np.nonzero(np.triu(near, 1))
        a, b = a + start, b + start
        new = (part[a] < 0) | (part[a] != part[b])
        for earlier in range(table):
            a, b = a[new], b[new]
            new = keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
        counts += np.bincount(a, sizes[b], n).astype(np.int64) + np.bincount(b, sizes[a], n).astype(np.int64)
        while (apart := label[a] != label[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label != label[label]).any():
                label = label[label]
    return counts, label


def vector_links(classes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Links between distinct vectors (``node, n, vector``), found once each and summed up by task.

    Returns ``a, b, links``: node ``a`` is linked to that many vectors more, and ``b`` is a node it reaches.
    """
    tables, planes = tables_and_planes(classes.count(), cosine, recall)

    def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
        return flat.to_numpy().reshape(len(column), -1)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                keys = signs(unit(matrix(rows.column("vector"))), tables, planes)
                stored = pa.array([k.tobytes() for k in keys.astype("<i4")], pa.binary())
                for table in range(tables):
                    key = pa.array((int(length) * tables + table << planes) + keys[:, table])
                    yield pa.RecordBatch.from_arrays([key, stored, *rows.columns], ["key", "keys", *rows.schema.names])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "key"):
            if group.num_rows < 2:
                continue
            keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), "<i4").reshape(group.num_rows, tables)
            node, part, n = (group.column(c).to_numpy() for c in ("node", "part", "n"))
            counts, label = links_within(unit(matrix(group.column("vector"))), keys, (int(group.column("key")[0].as_py()) >> planes) % tables, part, n, cosine)
            linked = counts > 0
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]]), pa.array(counts[linked])], ["a", "b", "links"])

    kind = classes.schema["vector"].dataType.simpleString()
    rows = classes.select("node", "n", "vector").mapInArrow(keyed, f"key bigint, keys binary, node bigint, n bigint, vector {kind}")
    return tiled(rows, "key", F.col("node"), TILE).mapInArrow(compared, "a bigint, b bigint, links bigint")


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vector_groups(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.999, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more, and group what links connect.

    Returns for each row its id, ``n_links`` (other rows linked to it), ``component_id`` (the
    smallest id of its group) and ``kept``, true for the row with that id. Every link returned
    holds in double precision; ``recall`` is the chance to find a pair just at the threshold,
    and nearer pairs have a better one. Equal vectors are always linked, and compared with others
    once. Vectors that are null, empty or zero, or hold a null or a number that isn't finite, have
    no links and are groups of their own, and vectors of different lengths aren't linked. Rows with the same
    id are told apart by their vectors; equal rows are copies linked with each other.
    """
    vector = F.col(vector_column)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(comparable(vector), vector).alias("vector"))
    name = [F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(SEED), "vector").alias("i")]
    folder = new_run_dir(vectors.sparkSession)
    classes = rows.where("vector is not null").groupBy(*name).agg(F.min("id").alias("first_id"), F.count("*").alias("n"), F.any_value("vector").alias("vector"))
    classes = write_table(classes.withColumn("node", F.monotonically_increasing_id()), f"{folder}/classes")
    links = write_table(vector_links(classes, cosine, recall), f"{folder}/links")
    found = classes.select("h", "i", "node", "first_id", "n").join(connected_components(links), "node", "left")
    found = found.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = write_table(found, f"{folder}/labels")
    first = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = found.join(first, "component").select("h", "i", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    alone = F.col("vector").isNull()
    named = rows.select("id", *[F.when(~alone, c).alias(k) for c, k in zip(name, "hi")]).join(labels, ["h", "i"], "left")
    component = F.when(F.col("h").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return named.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))
    )
