"""Scores of texts by an interpolated modified Kneser-Ney model of word pairs.

Spark counts the words and then the pairs of the training texts. A word's number is
its place in the sorted array of word hashes, so pairs have exact 64-bit keys. Counts
lie in sorted arrays that workers map into memory; only the few numbers that the
discounts need go through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import by_size, utf8
from gridlens.llm.hash_arrays import SharedArrays, find, packed, store, unpacked
from gridlens.llm.words import word_names
from gridlens.plans.store import new_run_dir

END = np.uint64(xxhash.xxh64_intdigest(b" "))
#: Entries that a task gathers before it passes them on.
GATHERED = 1 << 21
WORDS, PAIRS, FOLLOWED = ("<u8", "<u4"), ("<u8", "<u4"), ("<u8", "<u4")


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Names of the lower-cased words of each text and of its end; how many each has."""
    names, counts = word_names([t.lower() for t in texts])
    return np.insert(names, np.cumsum(counts), END), counts + 1


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _gathered(parts: Iterator[np.ndarray], shard: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count keys over many batches of a task; rows ``shard, keys, counts`` have what goes to one shard, as arrays."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def out() -> pa.RecordBatch:
        to = shard(keys)
        cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1]]) if len(to) else np.zeros(0, np.int64)
        ends = np.r_[cuts[1:], len(to)]
        columns = [pa.array(to[cuts], pa.int32()), pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()), pa.array([counts[a:b].astype("<u4").tobytes() for a, b in zip(cuts, ends)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["shard", "keys", "counts"])

    for part in parts:
        keys, counts = _summed(np.concatenate([keys, part]), np.concatenate([counts, np.ones(len(part), np.int64)]))
        if len(keys) > GATHERED:
            yield out()
            keys, counts = keys[:0], counts[:0]
    yield out()


def _stored(rows: DataFrame, shards: int, path: str, types: tuple[str, ...]) -> SharedArrays:
    """Bring each shard's keys together, add up their counts and store them sorted."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            own = [np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("keys", "<u8"), ("counts", "<u4"))]
            keys, counts = _summed(np.concatenate([keys, own[0]]), np.concatenate([counts, own[1]]))
        yield pa.RecordBatch.from_arrays([pa.array([packed(keys, np.minimum(counts, 2**32 - 1).astype("<u4"))], pa.binary())], ["file"])

    store(rows.repartitionById(shards, F.col("shard")).mapInArrow(joined, "file binary"), path)
    return SharedArrays(rows.sparkSession, path, types)


def _cuts(files: DataFrame) -> tuple[np.ndarray, int, int]:
    """Discounts for counts of 1, 2 and more; the number of keys and the sum of their counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                counts = unpacked(data.as_py(), WORDS)[1]
                n = [int((counts == k).sum()) for k in (1, 2, 3, 4)] + [len(counts), int(counts.sum(dtype=np.int64))]
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in n], [f"n{i}" for i in range(6)])

    row = files.select("content").mapInArrow(counted, ", ".join(f"n{i} bigint" for i in range(6))).agg(*[F.sum(f"n{i}") for i in range(6)]).first()
    n = [x or 0 for x in row]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    cut = [min(k - 0.1, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else 0.5 for k in (1, 2, 3)]
    return np.array([0.0, *cut]), n[4], n[5]


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts by a model learnt from the rows where ``training`` is true.

    Texts are lower-cased (A-Z); tokens are what ASCII white space separates, and an end.
    A null text is empty. Words that training lacks share the probability of one more
    word. Returns the id, ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (by word frequency with add-one smoothing) and
    ``score``, both log10 probabilities of the text. Without training rows both are 0.
    """
    spark, folder = docs.sparkSession, f"{new_run_dir(docs.sparkSession)}/word-model"
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    learnt = docs.where(training).select(F.col(text_column).cast("string").alias("text"))
    kinds = "shard int, keys binary, counts binary"

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (_tokens(utf8(b.column("text")))[0] for b in by_size(batches, "text"))
        yield from _gathered(parts, lambda k: ((k >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32))

    vocabulary = _stored(learnt.mapInArrow(words, kinds), shards, f"{folder}/words", WORDS)
    _, distinct, total = _cuts(spark.read.format("binaryFile").load(f"{folder}/words"))

    def numbered(texts: list[bytes], files: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers from 1 (0: unknown), their counts, pair keys, and the number of tokens of each text."""
        names, counts = _tokens(texts)
        unique, which = np.unique(names, return_inverse=True)
        place, values = find(files, unique)
        number = (place + 1)[which].astype(np.uint64)
        before = np.r_[np.uint64(0), number[:-1]]
        before[np.r_[0, np.cumsum(counts)[:-1]]] = distinct + 1
        seen = values[0][which] if values else np.zeros(len(number), np.uint32)
        return number, seen, before << np.uint64(32) | number, counts

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = vocabulary.open()
        parts = (numbered(utf8(b.column("text")), files)[2] for b in by_size(batches, "text"))
        yield from _gathered(parts, lambda k: ((k >> np.uint64(32)) * np.uint64(shards) // np.uint64(distinct + 2)).astype(np.int32))

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (unpacked(x.as_py(), PAIRS)[0] & np.uint64(2**32 - 1) for b in batches for x in b.column(0))
        yield from _gathered(parts, lambda k: (k * np.uint64(shards) // np.uint64(distinct + 2)).astype(np.int32))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                keys, counts = unpacked(data.as_py(), PAIRS)
                first = np.flatnonzero(np.r_[True, (keys[1:] ^ keys[:-1]) >> np.uint64(32) != 0][: len(keys)])
                sums = [np.add.reduceat(x, first) if len(first) else x for x in (counts.astype(np.int64), cut[np.minimum(counts, 3)])]
                if len(first):
                    before = keys[first] >> np.uint64(32)
                    shard = pa.array([int(before[0]) * shards // (distinct + 2)], pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array([packed(before, sums[0].astype("<f8"), sums[1].astype("<f8"))], pa.binary()), shard], ["file", "shard"])

    pair_counts = _stored(learnt.mapInArrow(pairs, kinds), shards, f"{folder}/pairs", PAIRS)
    stored_pairs = spark.read.format("binaryFile").load(f"{folder}/pairs")
    cut, _, _ = _cuts(stored_pairs)
    store(stored_pairs.select("content").mapInArrow(contexts, "file binary, shard int").repartitionById(shards, F.col("shard")), f"{folder}/contexts")
    context_sums = SharedArrays(spark, f"{folder}/contexts", ("<u8", "<f8", "<f8"))
    follow_counts = _stored(stored_pairs.select("content").mapInArrow(followed, kinds), shards, f"{folder}/followed", FOLLOWED)
    low_cut, low_keys, low_total = _cuts(spark.read.format("binaryFile").load(f"{folder}/followed"))
    removed = _removed(spark.read.format("binaryFile").load(f"{folder}/followed"), low_cut)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, pair_files, follow_files = vocabulary.open(), pair_counts.open(), follow_counts.open()
        sums = context_sums.open()
        for batch in by_size(batches, "text"):
            number, seen, keys, sizes = numbered(utf8(batch.column("text")), files)
            first = np.r_[0, np.cumsum(sizes)[:-1]]
            base, score = np.zeros(len(sizes)), np.zeros(len(sizes))
            if total:
                base = np.add.reduceat(np.log10((seen + 1.0) / (total + distinct + 1)), first)
                words, which = np.unique(number, return_inverse=True)
                follow = find(follow_files, words)[1][0]
                low = ((follow - low_cut[np.minimum(follow, 3)]) / low_total + removed / low_total / (distinct + 1))[which]
                unique, pair = np.unique(keys, return_inverse=True)
                count = find(pair_files, unique)[1][0]
                before, context = np.unique(unique >> np.uint64(32), return_inverse=True)
                whole, taken = (x[context] for x in find(sums, before)[1])
                known = np.maximum(whole, 1)
                high, weight = (count - cut[np.minimum(count, 3)]) / known, np.where(whole > 0, taken / known, 1.0)
                score = np.add.reduceat(np.log10(high[pair] + weight[pair] * low), first)
            columns = [pa.array(sizes), pa.array(np.add.reduceat((number > 0).astype(np.int64), first)), pa.array(np.full(len(sizes), total)), pa.array(base), pa.array(score)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double").withColumnRenamed("id", id_column)


def _removed(files: DataFrame, cut: np.ndarray) -> float:
    """What the discounts take from all counts together."""

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array([float(cut[np.minimum(unpacked(data.as_py(), WORDS)[1], 3)].sum())])], ["taken"])

    return files.select("content").mapInArrow(taken, "taken double").agg(F.sum("taken")).first()[0] or 0.0
