"""Stretches of text that repeat themselves, such as a phrase said over and over.

A run is a longest stretch of words with a period: words that far apart are the
same. Every run that holds its period at least twice contains the longest Lyndon
word starting at some place, in the order of the words or in the reverse order.
So the lengths of those Lyndon words give all periods worth trying. They are what
the first phase of Baier's suffix sorter groups suffixes by. From such a word, the
longest common extensions to both sides give the whole run.

A run that holds its period four times has three of each of its word triples.
Only stretches of such triples are searched, which loses no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import by_size, mix, utf8
from gridlens.llm.words import covered, window_names, word_names

#: How often a run holds its period, and how many words it has, at least.
TIMES, WORDS = 4, 6

RUNS = "array<struct<start bigint, length bigint, period bigint>>"


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places whose suffixes start with the same Lyndon word form a group; at first
    that word is one letter. From the greatest group down, the places of a group
    prolong the words of the places before them that are still to come, and those
    places move to new groups just above their old one.
    """
    n = len(letters)
    length, group = [1] * n, list(letters)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    members: dict[int, list[int]] = {}
    for place, letter in enumerate(letters):
        members.setdefault(letter, []).append(place)
    names = sorted(members)
    lower, upper = dict(zip(names[1:], names)), dict(zip(names, names[1:]))
    new, current = names[-1] + 1 if names else 0, names[-1] if names else None
    while current is not None:
        moves: dict[tuple[int, int], list[int]] = {}
        for place in members.pop(current):
            if group[place] != current or (prior := before[place]) >= 0 and group[prior] == current:
                continue
            times, following = 1, after[place]
            while following < n and group[following] == current:
                times, following = times + 1, after[following]
            if following < n:
                before[following] = prior
            if prior >= 0:
                after[prior] = following
                length[prior] += times * length[place]
                moves.setdefault((times, group[prior]), []).append(prior)
        for times, old in sorted(moves, reverse=True):
            members[new] = moves[times, old]
            for place in members[new]:
                group[place] = new
            lower[new] = old
            if (above := upper.get(old)) is not None:
                upper[new], lower[above] = above, new
            upper[old] = new
            new += 1
        current = lower.get(current)
    return length


def _common(powers: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words are equal from places ``a`` and ``b`` on, or before them; a < b."""
    total = np.zeros(len(a), dtype=np.int64)
    for k in range(len(powers) - 1, -1, -1):
        names, step = powers[k], 1 << k
        x, y = (a - total - step, b - total - step) if back else (a + total, b + total)
        inside = np.flatnonzero((x >= 0) & (y < len(names)))
        total[inside[names[x[inside]] == names[y[inside]]]] += step
    return total


def find_runs(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs of the texts' words: rows of start (among all words), length and period, sorted by start, then period.

    ``names`` has a 64-bit name for each word of all texts in turn, ``text`` the number of its text.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if len(names) < WORDS:
        return none
    triples = mix(window_names(names, 3), text[2:].astype(np.uint64))
    _, kind, count = np.unique(triples, return_inverse=True, return_counts=True)
    often = (count[kind] >= TIMES - 1) & (text[2:] == text[:-2])
    change = np.flatnonzero(np.diff(np.r_[False, often, False]))
    starts, ends = change[::2], change[1::2]
    keep = ends - starts >= WORDS - 2
    starts, ends = starts[keep], ends[keep] + 2
    if not len(starts):
        return none
    # The stretches in turn, with a name that occurs once behind each.
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first - starts, sizes)
    last = first + sizes - 1
    words = names[np.minimum(place, len(names) - 1)]
    words[last] = mix(np.arange(len(last), dtype=np.uint64), np.uint64(len(names)))
    powers = [words]
    while 1 << len(powers) < sizes.max():
        half = 1 << (len(powers) - 1)
        powers.append(mix(powers[-1][:-half], powers[-1][half:]))
    letters = np.unique(words, return_inverse=True)[1]
    found = []
    for order in (letters, letters.max() - letters):
        order = order.tolist()
        lengths = [lyndon_lengths(order[a:b]) + [0] for a, b in zip(first.tolist(), last.tolist())]
        period = np.fromiter((x for part in lengths for x in part), np.int64, len(words))
        a = np.flatnonzero(period)
        a = a[words[a] == words[np.minimum(a + period[a], len(words) - 1)]]
        period = period[a]
        left, right = _common(powers, a, a + period, back=True), _common(powers, a, a + period, back=False)
        found.append(np.stack([place[a - left], left + period + right, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(WORDS, TIMES * runs[:, 2])]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def collapse_repetitions(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Find the runs of every text, and reduce each run to its first period.

    Words are what ASCII white space separates. A run holds its smallest period at
    least four times and has six words or more; no word beside it continues it. Returns
    ``row`` (a struct of the other columns), ``n_words``, ``runs`` (start as a word number
    from 0, length and period in words; sorted by start, then period) and
    ``kept_text``: the words that no run contains after its first period, joined by
    a space. A null text counts as empty. Every row is judged alone, so repeated
    rows and ids change nothing.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            texts = utf8(batch.column("text"))
            names, counts = word_names(texts)
            ends = np.cumsum(counts)
            runs = find_runs(names, np.repeat(np.arange(len(texts)), counts))
            owner = np.searchsorted(ends, runs[:, 0], "right")
            gone = covered(runs[:, 0] + runs[:, 2], runs[:, 1] - runs[:, 2], len(names))
            kept = []
            for text, a, b in zip(texts, (ends - counts).tolist(), ends.tolist()):
                words = text.split()
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone[a:b])] if gone[a:b].any() else words))
            fields = [pa.array(runs[:, 0] - (ends - counts)[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            columns = [batch.column("row"), pa.array(counts), lists, pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "runs", "kept_text"])

    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    rows = docs.select(others.alias("row"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(collapsed, f"row {rows.schema['row'].dataType.simpleString()}, n_words bigint, runs {RUNS}, kept_text string")
