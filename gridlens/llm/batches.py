"""Helpers for code that works on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
LAST_ID = 2**63 - 1


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of each pair (a, b); the order of the two counts."""
    h = (a ^ (a >> np.uint64(32))) * GOLDEN + b
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def by_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``.

    A row is never cut, so a longer text is a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).fill_null("").cast(pa.binary())
        ends = np.frombuffer(sizes.buffers()[1], dtype=np.int32)[sizes.offset : sizes.offset + len(sizes) + 1]
        part = (ends[:-1] - ends[0]) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(a), int(b - a))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; null counts as empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


class Recent(dict):
    """Results by key for what was used of late: at most about twice ``most``, all of the current batch besides."""

    def __init__(self, most: int):
        self.most, self.older = most, {}

    def lacking(self, keys: set) -> list:
        """Start a batch that needs ``keys``; returns those whose results are to be added."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        new = [k for k in keys if k not in self]
        self.update((k, self.older[k]) for k in new if k in self.older)
        return [k for k in new if k not in self]
