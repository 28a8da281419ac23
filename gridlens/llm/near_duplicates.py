"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits: six blocks, of which each two form a segment. If two
fingerprints differ in at most four bits, then some segment has at most two of
them while two of the four blocks outside it have none. So each fingerprint
gets a key for each segment and each two outer blocks: the blocks as they are,
and a nearby codeword of the binary Golay code for the segment. Two words that
differ in up to two bits always share a codeword within distance four, and a
word has one or six of those. Fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import by_size, text_key, utf8
from gridlens.llm.components import connected_components
from gridlens.plans.store import new_run_dir, write_table

MOST_BITS = 4
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Generator polynomial of the (23, 12) binary Golay code.
GENERATOR = 0xC75


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, each hashed with XXH64."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(shingles), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles[i : i + (1 << 16)]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: 0 for codewords."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """By remainder, the error patterns of up to four bits that lead to a codeword: one pattern of up to three bits and, where that has three, five of four."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    rest = _remainder(patterns)
    order = np.argsort(rest, kind="stable")
    counts = np.bincount(rest, minlength=2048)
    table = np.zeros((2048, 6), dtype=np.int64)
    table[rest[order], np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)] = patterns[order]
    return table, counts


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and for each key the place of its fingerprint."""
    ends = 64 - np.cumsum(BLOCKS)
    blocks = [(prints >> np.uint64(e) & np.uint64((1 << n) - 1)).astype(np.int64) for e, n in zip(ends, BLOCKS)]
    table, counts = _errors()
    keys, rows, kind = [], [], 0
    for s in (0, 2, 4):
        word = blocks[s] << BLOCKS[s + 1] | blocks[s + 1]
        rest = _remainder(word)
        row = np.repeat(np.arange(len(word)), counts[rest])
        turn = np.arange(len(row)) - np.repeat(np.cumsum(counts[rest]) - counts[rest], counts[rest])
        codeword = (word[row] ^ table[rest[row], turn]) >> 11
        for i, j in combinations([b for b in range(6) if b not in (s, s + 1)], 2):
            keys.append(kind << 34 | codeword << 22 | (blocks[i] << 11 | blocks[j])[row])
            rows.append(row)
            kind += 1
    return np.concatenate(keys), np.concatenate(rows)


def _spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """As few of the links as keep together what they all keep together."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept: list[tuple[int, int]] = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := root(x)) != (q := root(y)):
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return np.array(kept, dtype=np.int64).reshape(-1, 2).T


def _linked(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that share a key and differ in at most ``bits`` bits; equal keys are neighbours."""
    found, at, step = [], np.arange(len(keys)), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= bits]
        found.append(np.stack([prints[near], prints[near + step]]))
        step += 1
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``fingerprint``) differing in at most ``bits`` bits.

    Tasks compare what shares a key and return only links that connect something
    new, so a large group of near copies gives few rows.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            keys, rows = golay_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows])], ["key", "fingerprint"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, dtype=np.int64)
        a = b = np.zeros(0, dtype=np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if len(keys) and keys[0] != keys[-1]:
                done = np.searchsorted(keys, keys[-1])
                x, y = _linked(keys[:done], prints[:done], bits)
                a, b = _spanning(np.concatenate([a, x]), np.concatenate([b, y]))
                keys, prints = keys[done:], prints[done:]
            if len(a) > 1 << 18:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                a = b = np.zeros(0, dtype=np.int64)
        x, y = _linked(keys, prints, bits)
        a, b = _spanning(np.concatenate([a, x]), np.concatenate([b, y]))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed_prints = prints.select("fingerprint").distinct().mapInArrow(keyed, "key bigint, fingerprint bigint")
    return keyed_prints.repartition("key").sortWithinPartitions("key").mapInArrow(compared, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``bits`` differing bits (4 at most), directly or through others.

    Texts are lower-cased (A-Z) and split at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words (or null) has the
    fingerprint 0. Returns a row for each row of ``docs``: its id, ``text_key``
    (a hash of the text), ``fingerprint`` (bigint), ``group_key`` (a fingerprint
    that names the group) and ``component_id``, the group's smallest id (null if
    the group has none).
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be from 0 to {MOST_BITS}")

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            own = pa.array([fingerprint(t, shingle) for t in utf8(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), own], ["id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text_key(F.col(text_column)).alias("text_key"), F.col(text_column).cast("string").alias("text"))
    rows = write_table(rows.mapInArrow(printed, "id bigint, text_key bigint, fingerprint bigint"), f"{new_run_dir(docs.sparkSession)}/fingerprints")
    groups = connected_components(fingerprint_links(rows, bits))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")).join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    prints = prints.withColumn("group_key", F.coalesce("component", "fingerprint"))
    first = prints.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    labels = prints.select("fingerprint", "group_key").join(first, "group_key")
    return rows.join(labels, "fingerprint").select(F.col("id").alias(id_column), "text_key", "fingerprint", "group_key", "component_id")
