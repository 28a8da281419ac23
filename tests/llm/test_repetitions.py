"""Repeated stretches against a version that tries every period (all texts are made up)."""

import random

import numpy as np
from pyspark.sql import functions as F

from gridlens.llm.repetitions import collapse_repetitions, find_runs, lyndon_lengths


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(a <= start and start + length <= a + n and period % p == 0 for a, n, p in found)
            if length >= max(6, 4 * period) and not inside:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_lyndon(letters, place):
    """The longest stretch from ``place`` that is less than all its own ends."""
    n = len(letters)
    return max(e - place for e in range(place + 1, n + 1) if all(letters[place:e] < letters[k:e] for k in range(place + 1, e)))


def some_words(rng):
    words = [rng.choice("abc") for _ in range(rng.randrange(40))]
    if words and rng.random() < 0.7:
        a = rng.randrange(len(words))
        part = words[a : a + rng.randrange(1, 8)]
        words[a:a] = part * rng.randrange(2, 8) + part[: rng.randrange(len(part))]
    return words


def test_lyndon_words_by_grouping():
    rng = random.Random(1)
    for _ in range(300):
        letters = [ord(w) for w in some_words(rng)]
        assert lyndon_lengths(letters) == [plain_lyndon(letters, i) for i in range(len(letters))]


def test_runs_of_many_texts_at_once():
    rng = random.Random(2)
    texts = [some_words(rng) for _ in range(400)]
    counts = [len(t) for t in texts]
    first = np.cumsum(counts) - counts
    names = np.array([ord(w) * 977 for t in texts for w in t], np.uint64)
    runs = find_runs(names, np.repeat(np.arange(len(texts)), counts))
    assert [tuple(r) for r in runs.tolist()] == [(int(a) + s, n, p) for a, t in zip(first, texts) for s, n, p in plain_runs(t)]


def test_documents_keep_the_first_period(spark):
    rows = [
        (1, "so it goes and goes and goes and goes and stops", "x"),
        (1, "so it goes and goes and goes and goes and stops", "x"),
        (2, None, None),
        (3, " \n ", "x"),
        (4, "ho " * 5, "x"),
        (5, "ho " * 6, "x"),
        (None, "long " + "a b\n" * 40000 + "end", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    found = collapse_repetitions(docs).select("row.doc_id", "n_words", F.transform("runs", lambda r: F.array(r.start, r.length, r.period)).alias("runs"), "kept_text")
    found = sorted(map(tuple, found.collect()), key=str)
    assert found == sorted([
        *[(1, 11, [[2, 8, 2]], "so it goes and stops")] * 2,
        (2, 0, [], ""), (3, 0, [], ""), (4, 5, [], "ho ho ho ho ho"), (5, 6, [[0, 6, 1]], "ho"),
        (None, 80002, [[1, 80000, 2]], "long a b end"),
    ], key=str)
    assert collapse_repetitions(docs.where("false")).count() == 0
