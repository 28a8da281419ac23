"""Groups of near vectors against a comparison of all pairs (all vectors are made up)."""

import numpy as np
import pytest

from gridlens.llm import near_vectors
from gridlens.llm.near_vectors import near_vector_groups

NAN, INF = float("nan"), float("inf")


def plain_groups(vectors, cosine):
    """Number of links and smallest id reached, by all pairs."""
    x = np.array(vectors, dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    label = np.arange(len(x))
    for _ in x:
        label = np.array([min([label[i], *label[near[i]]]) for i in range(len(x))])
    return list(zip(near.sum(axis=1).tolist(), label.tolist()))


@pytest.mark.parametrize("tile", [4096, 20])
def test_links_equal_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.standard_normal((12, 16)), [90, 30, 20, *[5] * 9], axis=0)
    vectors = (centres + rng.standard_normal(centres.shape) * 0.3).astype(np.float32)
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4), recall=1 - 1e-12).collect()
    wanted = plain_groups(vectors, 0.9)
    assert sorted(map(tuple, found)) == [(i, n, first, first == i) for i, (n, first) in enumerate(wanted)]


def test_odd_vectors(spark):
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, NAN]), (6, [INF, 1.0]), (7, [1e300, 1e300]), (8, [1e-300, 1e-300]),
        (9, [1.0, 1.0, 1.0]), (7, [1e300, 1e300]), (None, [-1.0, 1.0]), (10, [-1.0, 1.1]), (7, [1.0, -1.0]), (None, None),
    ]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, node int")
    found = sorted(map(tuple, near_vector_groups(vectors).collect()), key=str)
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 9)]
    assert found == sorted([*alone, *[(7, 2, 7, True)] * 2, (8, 2, 7, False), (None, 1, 10, False), (10, 1, 10, True), (7, 0, 7, True), (None, 0, None, False)], key=str)
    assert near_vector_groups(vectors.where("false")).count() == 0
