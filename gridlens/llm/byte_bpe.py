"""Byte-level BPE encoding and decoding without a regular expression.

The split pattern of the vocabulary is a small automaton over classes of code
points. Each code point is a function from the automaton's state before it to
the state after it. Composing functions is associative, so many blocks of text
are composed side by side, and a second pass fills in the states. A token of the
split starts wherever the states say so.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import Recent, by_size

#: Classes: letter, number, other, apostrophe before one or two letters of a contraction, the last white
#: space before something else (blank, or not), white space before white space or the end, gap between texts.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, SPACE, SPACES, GAP = range(9)
#: States: whole (the next code point starts a token), in letters, numbers, others, after a blank, in
#: white space, and with one or two letters of a contraction to come.
WHOLE, LETTERS, NUMBERS, OTHERS, AFTER_BLANK, IN_SPACES, ONE_MORE, TWO_MORE = range(8)
BEGINS = np.array([LETTERS, NUMBERS, OTHERS, ONE_MORE, TWO_MORE, AFTER_BLANK, WHOLE, IN_SPACES, WHOLE], dtype=np.uint8)
MOST_CACHED = 600_000
#: White space of the split pattern; Python's own also counts the four separators from U+001C.
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    table = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[WHITE] = SPACE
    return table


@cache
def _steps() -> tuple[np.ndarray, np.ndarray]:
    """By class and state: the next state, and whether the code point continues the token before it."""
    goes_on = np.zeros((9, 8), dtype=bool)
    goes_on[LETTER, [LETTERS, AFTER_BLANK]] = goes_on[NUMBER, [NUMBERS, AFTER_BLANK]] = goes_on[SPACES, IN_SPACES] = True
    for c in (OTHER, SHORT, LONG):
        goes_on[c, [OTHERS, AFTER_BLANK]] = True
    goes_on[:GAP, [ONE_MORE, TWO_MORE]] = True
    after = np.repeat(BEGINS[:, None], 8, axis=1)
    after[[SHORT, LONG], OTHERS] = after[[SHORT, LONG], AFTER_BLANK] = OTHERS
    after[:GAP, ONE_MORE], after[:GAP, TWO_MORE] = WHOLE, ONE_MORE
    return after, goes_on


def slice_starts(points: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Where tokens of the split start in an array of code points; ``gaps`` are places between texts, which start one too."""
    kind = _classes()[points]
    kind[gaps] = GAP
    space = kind == SPACE
    next_kind = np.r_[kind[1:], np.uint8(GAP)]
    kind[space & ((next_kind == SPACE) | (next_kind == GAP))] = SPACES
    kind[(kind == SPACE) & (points == 0x20)] = BLANK
    quote = np.flatnonzero(points == ord("'"))
    one, two = (np.r_[points, 0, 0][quote + k] for k in (1, 2))
    kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kind[quote[np.isin(one << 8 | two & 0xFF, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (two < 128)]] = LONG

    after, goes_on = _steps()
    blocks = max(1, int(len(kind) ** 0.5) // 2)
    width = -(-len(kind) // blocks)
    columns = np.ascontiguousarray(np.r_[kind, np.full(blocks * width - len(kind), GAP, np.uint8)].reshape(blocks, width).T).astype(np.intp) * 8
    flat, runs_on = after.ravel(), goes_on.ravel()
    whole = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
    for c in columns:
        whole = flat[c[:, None] + whole]
    state = np.zeros(blocks, dtype=np.uint8)
    for i in range(1, blocks):
        state[i] = whole[i - 1, state[i - 1]]
    starts = np.empty((width, blocks), dtype=bool)
    for i, c in enumerate(columns):
        at = c + state
        starts[i] = ~runs_on[at]
        state = flat[at]
    return np.flatnonzero(starts.T.ravel()[: len(kind)])


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a slice: neighbours are merged pair by pair, lowest rank first."""
    if data in ranks:
        return [ranks[data]]
    parts = [data[i : i + 1] for i in range(len(data))]
    if len(parts) > 512:
        return _merge_long(parts, ranks)
    none = len(ranks)
    pairs = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
    while pairs and (rank := min(pairs)) < none:
        i = pairs.index(rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The same merges for a very long slice, with a heap of pairs."""
    from heapq import heapify, heappop, heappush

    n = len(parts)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
    heapify(heap)
    while heap:
        _, i, a, b = heappop(heap)
        j = after[i]
        if parts[i] != a or j >= n or parts[j] != b:
            continue
        parts[i], parts[j] = a + b, b""
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y < n and (r := ranks.get(parts[x] + parts[y])) is not None:
                heappush(heap, (r, x, parts[x], parts[y]))
    return [ranks[p] for p in parts if p]


def encode(docs: DataFrame, rank_file: str, text_column: str = "text") -> DataFrame:
    """Encode texts: ``row`` (all columns but the text), ``ids``, and ``slice_ends``.

    ``slice_ends`` says how many ids come before the end of each slice, so ids can
    be decoded slice by slice. Null and empty texts have no ids. ``rank_file`` is
    read once here; a vocabulary has tens of thousands of short tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Recent(MOST_CACHED)
        for batch in by_size(batches, "text"):
            text = "\0".join([*batch.column("text").fill_null("").to_pylist(), ""])
            points = np.frombuffer(text.encode("utf-32-le"), np.int32)
            lengths = np.array([len(t) for t in batch.column("text").fill_null("").to_pylist()], dtype=np.int64)
            gaps = np.cumsum(lengths + 1) - 1
            starts = slice_starts(points, gaps)
            keep = np.ones(len(points), dtype=bool)
            keep[gaps] = False
            ends = np.r_[starts[1:], len(points)][keep[starts]]
            starts = starts[keep[starts]]
            parts = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            known.update((p, np.array(merge(p.encode(), ranks.value), "<i4").tobytes()) for p in known.lacking(set(parts)))
            ids = list(map(known.__getitem__, parts))
            slices = np.r_[0, np.searchsorted(starts, gaps)]
            total = np.r_[0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)]
            row = np.repeat(np.arange(len(gaps)), np.diff(slices))
            columns = [
                pa.ListArray.from_arrays(pa.array(total[slices].astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                pa.ListArray.from_arrays(pa.array(slices.astype(np.int32)), pa.array((total[1:] - total[slices[row]]).astype(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "ids", "slice_ends"])

    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    rows = docs.select(others.alias("row"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encoded, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, slice_ends array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``ids`` to ``decoded`` (binary: ids can end amid a character). Null ids give no bytes. Other columns stay."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: token for token, i in ranks.value.items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, encoded.withColumn("decoded", F.lit(b"")).schema)
