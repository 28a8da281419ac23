"""Sorted arrays in shared storage, written by Spark tasks and memory-mapped by workers.

A file holds the number of entries and then some arrays of that length. Files
follow each other in the order of their first array.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def packed(*arrays: np.ndarray) -> bytes:
    return b"".join([np.uint64(len(arrays[0])).tobytes(), *(np.ascontiguousarray(a).tobytes() for a in arrays)])


def unpacked(data: bytes | np.ndarray, types: tuple[str, ...]) -> list[np.ndarray]:
    data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
    n, at, out = int(data[:8].view(np.uint64)[0]), 8, []
    for kind in types:
        end = at + n * np.dtype(kind).itemsize
        out.append(data[at:end].view(kind))
        at = end
    return out


def store(files: DataFrame, path: str) -> None:
    """Write one file for each row: ``files`` has a binary column and one row a partition, in order."""
    files.select(F.col(files.columns[0]).cast("string").alias("value")).write.text(path)


class SharedArrays:
    """Where the files lie; ``open`` maps them in a worker.

    Files that workers can't open in place are sent to them by Spark.
    """

    def __init__(self, spark: SparkSession, path: str, types: tuple[str, ...]):
        files = spark.read.format("binaryFile").load(path).select("path").orderBy("path").collect()
        self.types, self.names = types, []
        for (name,) in files:
            url = urlparse(name)
            if url.scheme != "file":
                spark.sparkContext.addFile(name)
            self.names.append(unquote(url.path) if url.scheme == "file" else os.path.basename(name))

    def open(self) -> list[list[np.ndarray]]:
        maps = (np.memmap(n if os.path.isabs(n) else SparkFiles.get(n), np.uint8, "r") for n in self.names)
        return [x for x in (unpacked(m, self.types) for m in maps) if len(x[0])]


def find(files: list[list[np.ndarray]], keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Look up sorted keys: each one's place in all files in turn (-1 if it's missing), and its values."""
    place = np.full(len(keys), -1, dtype=np.int64)
    values = [np.zeros(len(keys), dtype=a.dtype) for a in (files[0][1:] if files else ())]
    cuts = np.r_[np.searchsorted(keys, np.array([f[0][0] for f in files], dtype=keys.dtype)), len(keys)]
    before = 0
    for (own, *others), a, b in zip(files, cuts[:-1], cuts[1:]):
        if b > a:
            at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
            hit = own[at] == keys[a:b]
            place[a:b][hit] = at[hit] + before
            for value, other in zip(values, others):
                value[a:b][hit] = other[at[hit]]
        before += len(own)
    return place, values
