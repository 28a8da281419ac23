"""Groups of words that differ in one letter, such as misspellings and the words they stand for.

One edit leaves the first or the last half of a word as it is, so words are compared
with those that share such a half. A group is a sorted list. Its words are matched
with the list from the front, and what adjacent words have in common is done once: a
row of the edit matrix belongs to a shared prefix, and holds only the three cells
around its diagonal. Prefixes with more than one edit are left out with all their words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import by_size, utf8
from gridlens.llm.tiles import groups, tiled
from gridlens.plans.store import new_run_dir, write_table

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: How many words one list has at most, and how many are matched at a time.
TILE, BLOCK = 1 << 17, 1 << 14


def count_words(docs: DataFrame, shortest: int, text_column: str = "text") -> DataFrame:
    """How often each word of ``shortest`` letters or more occurs: ``word, n``. Only A-Z are lower-cased."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in by_size(batches, "text"):
            for text in utf8(batch.column("text")):
                counts.update(w for w in LETTERS.findall(text.lower().decode()) if len(w) >= shortest)
            if len(counts) > 1 << 18:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit(words: list[str], first: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words that are one edit apart from those at ``queries``, within lists that are sorted and free of repeats.

    ``first`` tells which words start a list. Returns both places of each pair.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    start = np.cumsum(size) - size

    def letter(word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The letter at a place of each word: 0 behind its end, -1 elsewhere outside."""
        inside = (place >= 0) & (place < size[word])
        found = np.where(place == size[word], 0, -1)
        found[inside] = codes[(start[word] + place)[inside]]
        return found

    # How many letters each word shares with the one before it.
    shared, equal, depth = np.where(first, -1, 0), np.flatnonzero(~first), 0
    while len(equal := equal[letter(equal, depth) == letter(equal - 1, depth)]):
        depth += 1
        shared[equal] = depth

    word, node = queries, np.searchsorted(np.flatnonzero(first), queries, "right") - 1
    row = np.repeat([[2], [0], [1]], len(word), axis=1)  # edits so far if the query is one letter behind, level, or one ahead
    nodes, rest, depth = np.flatnonzero(first), np.arange(len(words)), 0
    pairs = [np.zeros((2, 0), np.int64)]
    while len(word):
        rest = rest[size[rest] >= depth]
        children = rest[shared[rest] <= depth]
        names = letter(children, depth)
        keys = (np.searchsorted(nodes, children, "right") - 1 << 21) + names
        own = np.stack([letter(word, depth + k) for k in (-1, 0, 1)])
        # Without an edit so far, every next letter is possible; after one, only those of the query.
        free = row.min(axis=0) == 0
        a = np.searchsorted(keys, node[free] << 21)
        many = np.searchsorted(keys, node[free] + 1 << 21) - a
        state = [np.repeat(np.flatnonzero(free), many)]
        child = [np.arange(many.sum()) + np.repeat(a - np.cumsum(many) + many, many)]
        for k in range(3):
            bound = np.flatnonzero(~free & (row[k] == 1) & (own[k] >= 0))
            for j in range(k):
                bound = bound[(row[j, bound] != 1) | (own[j, bound] != own[k, bound])]
            wanted = (node[bound] << 21) + own[k, bound]
            at = np.searchsorted(keys, wanted)
            hit = keys[np.minimum(at, len(keys) - 1)] == wanted if len(keys) else at < 0
            state.append(bound[hit])
            child.append(at[hit])
        state, child = np.concatenate(state), np.concatenate(child)
        word, row, own, name = word[state], row[:, state], own[:, state], names[child]
        ended = name == 0
        gap = size[word] - depth + 1
        near = ended & (gap >= 0) & (gap <= 2)
        near[near] = row[gap[near], near.nonzero()[0]] == 1
        pairs.append(np.stack([word[near], children[child[near]]]))
        behind = np.minimum(row[0] + (name != own[0]), row[1] + 1)
        level = np.minimum(np.minimum(row[1] + (name != own[1]), row[2] + 1), behind + 1)
        ahead = np.minimum(row[2] + (name != own[2]), level + 1)
        row = np.stack([behind, level, ahead])
        stay = ~ended & (row.min(axis=0) <= 1)
        word, node, row = word[stay], child[stay], row[:, stay]
        nodes, depth = children, depth + 1
    return tuple(np.concatenate(pairs, axis=1))


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """For each word that has near words: how many (``n_near``), and the most frequent one (``other``: its n below zero, and the word)."""
    half = F.floor(F.col("short") / 2).cast("int")
    length = F.length("word")
    short = F.explode(F.when(length > shortest, F.array(length, length - 1)).otherwise(F.array(length))).alias("short")
    sides = words.select("word", "n", short).withColumn("longer", length > F.col("short")).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("front"))
    turned = F.when(F.col("front"), F.col("word")).otherwise(F.reverse("word"))
    common = F.when(F.col("front"), half).otherwise(F.col("short") - half)
    rows = sides.select(
        F.concat(F.col("short").cast("string"), F.when(F.col("front"), "+").otherwise("-"), F.substring(turned, F.lit(1), common)).alias("key"),
        F.substring(turned, common + 1, length).alias("rest"), "word", "n", "longer",
        # Words that share both halves, but for a letter between, meet in the group of the first one only.
        F.when(~F.col("front"), F.xxhash64(F.substring("word", F.lit(1), half))).alias("head"),
    )

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in groups(batches, "key", least=BLOCK):
            key, tile = lists.column("key").to_numpy(), lists.column("tile").to_numpy()
            first = np.r_[True, (key[1:] != key[:-1]) | (tile[1:] != tile[:-1])]
            part, longer, n = (lists.column(c).to_numpy() for c in ("part", "longer", "n"))
            has_head, head = lists.column("head").is_valid().to_numpy(), lists.column("head").fill_null(0).to_numpy()
            place = pc.sort_indices(lists, sort_keys=[("n", "descending"), ("word", "ascending")]).to_numpy()
            rank = np.empty(len(place), np.int64)
            rank[place] = np.arange(len(place))
            rest = lists.column("rest").to_pylist()
            near, best = np.zeros(len(rank), np.int64), np.full(len(rank), len(rank))
            for at in range(0, len(rank), BLOCK):
                a, b = one_edit(rest, first, np.arange(at, min(at + BLOCK, len(rank))))
                meet = ~(longer[a] & longer[b]) & ((part[a] < 0) | (part[a] != part[b])) & ~(has_head[a] & (head[a] == head[b]))
                near += np.bincount(a[meet], minlength=len(rank))
                np.minimum.at(best, a[meet], rank[b[meet]])
            found = np.flatnonzero(near)
            other = place[best[found]]
            words = lists.column("word").combine_chunks()
            other = pa.StructArray.from_arrays([pa.array(-n[other]), words.take(pa.array(other))], ["n", "word"])
            yield pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(near[found]), other], ["word", "n_near", "other"])

    found = tiled(rows, "key", F.col("word"), TILE, "rest").mapInArrow(matched, "word string, n_near bigint, other struct<n bigint, word string>")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("other").alias("other"))


def spelling_groups(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5, text_column: str = "text") -> DataFrame:
    """The frequent words of all texts, each with the word it is probably a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, of at least
    ``shortest`` letters (4 or more) and ``least`` occurrences (``n``). Near words differ by one inserted,
    deleted or replaced letter. The most frequent near word (of equally frequent ones the
    first in code-point order) is a word's ``form`` if it is at least ``times`` as frequent.
    Returns ``word, form, root, n, n_near, form_n``; ``root`` is where the forms lead in
    the end, the word itself if it has none. Null texts have no words; repeated rows count each time.
    """
    folder = new_run_dir(docs.sparkSession)
    words = write_table(count_words(docs, shortest, text_column).where(F.col("n") >= least), f"{folder}/words")
    near = words.join(near_words(words, shortest), "word", "left")
    is_form = -F.col("other.n") >= times * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(is_form, c).alias(k) for c, k in ((F.col("other.word"), "form"), (-F.col("other.n"), "form_n"))])
    near = write_table(near, f"{folder}/near")
    # Each pass doubles how many forms a root is away; forms grow in frequency, so there is an end.
    steps, turn = write_table(near.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(onward, "root", "left")
        if joined.where("next is not null").isEmpty():
            break
        turn += 1
        steps = write_table(joined.select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{turn}")
    return near.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
