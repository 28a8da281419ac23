"""Removal of long passages that occur earlier in the corpus, by recompression.

A text is parsed in rounds, as in string recompression: first runs of one word,
then three times pairs of neighbours get a common symbol. A symbol's name is a
hash of what it stands for, so it is the same in every text without a shared
dictionary. Which symbols arise depends on few neighbours; each symbol carries
the span of words it depends on. Hence all occurrences of a passage contain the
same interior symbols. Every window of words is filed under its longest interior
symbol (under itself if it has none), equal windows meet there, and a hash of the
whole window tells whether they are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import LAST_ID, by_size, mix, text_key, utf8
from gridlens.llm.words import covered, window_names, word_names

PAIR_ROUNDS = 3
#: Bytes of a window's hash; its symbol's 64 bits count besides.
HASH_BYTES = 6
LOW = (1 << 32) - 1


def symbols(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbols of the last round: name, number of words, and the span of words (start, end) that each depends on.

    ``text`` numbers the text of each word. No symbol spans two texts, and a
    symbol next to a text's edge depends on what lies beyond it.
    """
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])])
    size = np.diff(np.r_[first, len(words)])
    name = np.where(size > 1, mix(words[first], size.astype(np.uint64)), words[first])
    low, high, own = first - 1, first + size + 1, text[first]
    for turn in range(PAIR_ROUNDS):
        left = mix(name, np.uint64(turn)) >> np.uint64(63) == 1
        joins = np.r_[left[:-1] & ~left[1:] & (own[1:] == own[:-1]), False]
        joined = np.r_[False, joins[:-1]]
        after, before = np.r_[high[1:], len(words) + 1], np.r_[-1, low[:-1]]
        high = np.where(left, after, high)
        low = np.where(left | joined, low, before)
        name = np.where(joins, mix(name, np.r_[name[1:], name[:1]]), name)
        size = size + np.where(joins, np.r_[size[1:], 0], 0)
        name, size, low, high, own = (x[~joined] for x in (name, size, low, high, own))
    return name, size, low, high


def _largest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The largest value of each non-empty range."""
    depth = np.frexp(end - start)[1] - 1
    out = np.zeros(len(start), dtype=values.dtype)
    for k in range(depth.max(initial=-1) + 1):
        at = depth == k
        out[at] = np.maximum(values[start[at]], values[end[at] - (1 << k)])
        values = np.maximum(values[: len(values) - (1 << k)], values[1 << k :])
    return out


def _filed(ids: np.ndarray, keys: np.ndarray, texts: list[bytes], window: int) -> pa.RecordBatch:
    """Rows for the windows of some texts: the first of equal windows under its symbol, the others as repeats."""
    order = np.lexsort((keys, ids))
    order = order[np.r_[True, (np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0)]]
    names, counts = word_names([texts[i] for i in order])
    text = np.repeat(np.arange(len(order)), counts)
    at = np.flatnonzero(text[window - 1 :] == text[: max(0, len(text) - window + 1)])
    whole = window_names(names, window)[at]
    if len(at):
        name, size, low, high = symbols(names, text)
        value = np.minimum(size, 15).astype(np.uint64) << np.uint64(60) | name >> np.uint64(4)
        a, b = np.searchsorted(low, at), np.searchsorted(high, at + window, "right")
        inner = b > a
        route = mix(whole, np.uint64(1))
        route[inner] = _largest(value, a[inner], b[inner])
    else:
        route = whole
    again = np.ones(len(at), dtype=bool)
    again[np.unique(whole, return_index=True)[1]] = False
    cut = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (text[at[1:]] != text[at[:-1]]) | (route[1:] != route[:-1]) | (again[1:] != again[:-1])]) if len(at) else at
    number = np.diff(np.r_[cut, len(at)])
    seen = again[cut]
    data = whole.astype("<u8").view(np.uint8).reshape(-1, 8)[~again, :HASH_BYTES].tobytes()
    ends = np.cumsum(np.where(seen, 0, number) * HASH_BYTES)
    windows = pa.Array.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(data)])
    row = text[at[cut]]
    start = at[cut] - (np.cumsum(counts) - counts)[row]
    columns = [pa.array(route[cut].view(np.int64)), pa.array(ids[order][row]), pa.array(keys[order][row] << 32 | start), windows, pa.array(np.where(seen, number, 0).astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["route", "id", "at", "windows", "repeats"])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Where windows start that occur earlier: ``id, at, repeats`` (``at``: text key and place; so many windows in turn).

    ``docs`` has ``id, key, text``. Of equal windows in one batch only the first is
    shuffled, so a passage that many texts share arrives once for each batch.
    """

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            yield _filed(batch.column("id").to_numpy(), batch.column("key").to_numpy(), utf8(batch.column("text")), window)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=t) for t in (np.uint64, np.int64, np.int64, np.int64)]
        for batch in batches:
            route, ids, at, repeats = (batch.column(c).to_numpy() for c in ("route", "id", "at", "repeats"))
            binary = batch.column("windows")
            ends = np.frombuffer(binary.buffers()[1], np.int32)[binary.offset : binary.offset + len(binary) + 1]
            hashes = np.zeros(((ends[-1] - ends[0]) // HASH_BYTES, 8), dtype=np.uint8)
            if len(hashes):
                hashes[:, :HASH_BYTES] = np.frombuffer(binary.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(-1, HASH_BYTES)
            number = np.diff(ends) // HASH_BYTES
            row = np.repeat(np.arange(len(ids)), number)
            place = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            old = len(kept[0])
            every = [np.concatenate(x) for x in zip(kept, (mix(route[row].view(np.uint64), hashes.view("<u8")[:, 0]), route[row], ids[row], place))]
            _, first, which = np.unique(every[0], return_index=True, return_inverse=True)
            first_of = first[which]
            again = np.flatnonzero((every[2] != every[2][first_of]) | (every[3] != every[3][first_of]))
            again = again[again >= old] - old
            cut = np.flatnonzero(np.r_[True, (np.diff(again) != 1) | (np.diff(row[again]) != 0)]) if len(again) else again
            known = repeats > 0
            out = [np.r_[ids[known], ids[row[again[cut]]]], np.r_[at[known], place[again[cut]]], np.r_[repeats[known], np.diff(np.r_[cut, len(again)])].astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), ["id", "at", "repeats"])
            if len(row):
                stay = first[every[1][first] == route[row[-1]]]
                kept = [x[stay] for x in every]

    rows = docs.select("id", "key", "text").mapInArrow(filed, "route bigint, id bigint, at bigint, windows binary, repeats int")
    return rows.repartition("route").sortWithinPartitions("route", "id", "at").mapInArrow(compared, "id bigint, at bigint, repeats int")


def remove_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word that a window of ``window`` words covers whose words also start earlier.

    Earlier is a smaller id, or the same document and an earlier start. Windows are
    judged on the input. Words are what ASCII white space separates; a null text has
    none. A null id counts as the largest. Rows with one id but other texts are
    documents of their own, ordered by a hash of the text; repeated rows are one
    document and get the same result. Returns ``row`` (a struct of all columns of
    ``docs``), ``n_words``, ``n_removed`` and ``kept_text``, the other words joined
    by one space.
    """
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID)).alias("id"),
        (text_key(F.col(text_column)).bitwiseAND(F.lit(LOW)) - (1 << 31)).alias("key"),
    )
    text = F.col("row").getField(text_column).cast("string").alias("text")
    found = repeated_windows(keyed.select("id", "key", text), window)
    spans = found.groupBy("id", F.shiftright("at", 32).alias("key")).agg(
        F.collect_list(F.col("at").bitwiseAND(F.lit(LOW)).cast("int")).alias("starts"), F.collect_list("repeats").alias("repeats")
    )

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            n_words, n_removed, kept = [], [], []
            for text, starts, repeats in zip(utf8(batch.column("text")), batch.column("starts"), batch.column("repeats")):
                words = text.split()
                n_words.append(len(words))
                if starts.is_valid:
                    gone = covered(starts.values.to_numpy(), repeats.values.to_numpy() + window - 1, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_removed", "kept_text"])

    row = keyed.schema["row"].dataType.simpleString()
    return keyed.join(spans, ["id", "key"], "left").select("row", text, "starts", "repeats").mapInArrow(cleaned, f"row {row}, n_words bigint, n_removed bigint, kept_text string")
