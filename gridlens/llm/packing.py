"""Packing of tokenised documents into sequences of one length.

Minimum bin slack: a sequence gets the longest piece left and then the
combination of other lengths that fills it best, found by subset sums on a
bitset. Only lengths matter for this, and there are at most as many as tokens in
a sequence. So the plan is made from the number of pieces of each length,
and one combination is used as often as the numbers allow. The plan's size does not
depend on the number of documents; Spark then deals the pieces out by it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm.batches import by_size, text_key, utf8
from gridlens.plans.store import new_run_dir, write_table

#: A worker process forgets the ids of words once it holds about so many bytes of them.
MOST_CACHED = 48 << 20
#: What an entry takes besides its word and ids.
ENTRY_BYTES = 180
#: Pieces of one length are numbered in so many groups.
GROUPS = 1024


def fullest(lengths: list[int], counts: dict[int, int], space: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``space``; long pieces first."""
    reach, steps, whole = 1, [], (2 << space) - 1
    for length in lengths:
        if length > space:
            continue
        left, number = min(counts[length], space // length), 1
        while left and not reach >> space & 1:
            number = min(number, left)
            steps.append((length, number, reach))
            reach |= reach << length * number & whole
            left, number = left - number, 2 * number
        if reach >> space & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, number, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + number
            total -= length * number
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and run of its pieces: length, first piece, pieces a sequence, first sequence, place there, sequences."""
    counts, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        lengths = sorted(counts, reverse=True)
        longest = lengths[0]
        counts[longest] -= 1
        chosen = fullest(lengths, counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, place = min(counts[n] // k for n, k in chosen.items()), 0
        for length, number in chosen.items():
            plan.append((length, used[length], number, sequence, place, times))
            place += length * number
            used[length] += number * times
            counts[length] -= number * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return plan


class KnownWords(dict):
    """The packed ids of words met so far, and how many bytes they take."""

    size = 0

    def learn(self, words: list[bytes], ids: list[bytes]) -> None:
        self.update(zip(words, ids))
        self.size += sum(map(len, words)) + sum(map(len, ids)) + ENTRY_BYTES * len(words)

    def forget(self) -> None:
        self.clear()
        self.size = 0


def pack_ids(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def tokenizer_and_known_words(vocabulary: str) -> tuple[Tokenizer, KnownWords]:
    """The tokenizer and the packed ids of words met so far, which tasks of one worker process share."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer, KnownWords()


def word_ids(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """The packed ids of each word.

    All words are encoded as one text with a mark after each, which is much faster than one by one.
    Should the marks not come back as they went in, since a word has one too, each is encoded alone.
    """
    mark = tokenizer.encode("\0", add_special_tokens=False).ids
    text = b" \0 ".join([*words, b""]).decode()
    ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
    ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else ids[:0]
    if len(ends) != len(words):
        return [pack_ids(*e.ids) for e in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
    packed, ends = ids.tobytes(), (4 * ends).tolist()
    return [packed[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise texts, end each with ``end_id``, and cut those longer than ``capacity``.

    Returns ``id, text_key, piece, start, length, ids_crc32``. Texts are tokenised in parts
    that ASCII white space separates, which suits tokenizers that drop it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = tokenizer_and_known_words(vocabulary.value)
        for batch in by_size(batches, "text"):
            if known.size > MOST_CACHED:
                known.forget()
            words = [t.split() for t in utf8(batch.column("text"))]
            flat = list(chain.from_iterable(words))
            found = list(map(known.get, flat))
            new = list({w for w, ids in zip(flat, found) if ids is None})
            for i in range(0, len(new), 512):
                known.learn(new[i : i + 512], word_ids(tokenizer, new[i : i + 512]))
            found = iter([known[w] if ids is None else ids for w, ids in zip(flat, found)] if new else found)
            out = []
            for row, own in enumerate(words):
                ids = b"".join([*islice(found, len(own)), pack_ids(end_id)])
                parts = (ids[a : a + 4 * capacity] for a in range(0, len(ids), 4 * capacity))
                out += [(row, k, k * capacity, len(part) // 4, zlib.crc32(part)) for k, part in enumerate(parts)]
            row, *columns = map(np.array, zip(*out))
            columns = [pa.array(c, pa.int32() if k == 0 else pa.int64()) for k, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), batch.column("text_key").take(pa.array(row)), *columns], ["id", "text_key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_column).alias("id"), text_key(F.col(text_column)).alias("text_key"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, text_key bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack documents into few sequences of at most ``capacity`` tokens.

    Returns a row for each piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, its place there. Null and empty texts have only the end
    token. Repeated rows are packed as often as they occur.
    """
    pieces = write_table(token_pieces(docs, tokenizer_file, capacity, end_id, id_column, text_column), f"{new_run_dir(docs.sparkSession)}/pieces")
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "text_key", "piece"), F.lit(GROUPS)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(totals, capacity)), dtype=np.int64).reshape(-1, 6)
    plan = docs.sparkSession.sparkContext.broadcast(plan)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, number, sequence, place, _ = plan.value.T
        order = lengths << 48 | first
        for batch in batches:
            length, turn = batch.column("length").to_numpy(), batch.column("turn").to_numpy()
            at = np.searchsorted(order, length << 48 | turn, "right") - 1
            turn = turn - first[at]
            columns = [pa.array(sequence[at] + turn // number[at]), pa.array(place[at] + turn % number[at] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "sequence_id", "offset"])

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turn = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "text_key", "piece")) - 1
    numbered = pieces.withColumn("turn", turn).join(counts.select("length", "part", before.alias("before")), ["length", "part"])
    numbered = numbered.select("id", "piece", "start", "length", "ids_crc32", (F.col("turn") + F.col("before")).alias("turn"))
    kind = numbered.schema["id"].dataType.simpleString()
    packed = numbered.mapInArrow(dealt, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_column)
