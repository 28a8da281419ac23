"""Language identification by character language models.

Each language has an interpolated modified Kneser-Ney model of the letters of its
words. A word's letters follow its start, so contexts do not cross words. All
models share one sorted array of letter sequences, each packed into 64 bits, with
the log probability and back-off weight in every language beside it.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import by_size

ORDER = 4
#: What a text may cost beyond its language's limit, in nats: about as much as a key or two of random letters. It counts for little in a long text.
ALLOWANCE = 150.0
START, END = "\x02", "\x03"


@cache
def _letters() -> np.ndarray:
    """Code points in lower case, with a blank for all that is no letter."""
    points = (chr(c) for c in range(0x110000))
    return np.array([ord(c.lower()[0]) if unicodedata.category(c)[0] == "L" else 32 for c in points], dtype=np.int32)


def kneser_ney(counts: dict[str, int], order: int = ORDER) -> tuple[dict[str, float], dict[str, float]]:
    """Interpolated modified Kneser-Ney estimates from counts of letter sequences.

    Sequences have ``order`` letters, or fewer if they begin a word. Returns the
    probability of each sequence's last letter after the others, and the weight
    with which each context passes on to the next shorter one.
    """
    levels: list[dict[str, int]] = [defaultdict(int) for _ in range(order + 1)]
    for gram, n in counts.items():
        levels[len(gram)][gram] += n
    for k in range(order, 1, -1):
        for gram in levels[k]:
            levels[k - 1][gram[1:]] += 1
    probability: dict[str, float] = {}
    weight: dict[str, float] = {}
    floor = 1 / (len(levels[1]) + 1)
    for level in levels[1:]:
        of = Counter(min(n, 4) for n in level.values())
        exact = Counter(n for n in level.values() if n <= 4)
        y = exact[1] / (exact[1] + 2 * exact[2]) if exact[1] else 0.5
        cut = [0.0] + [min(k - 0.1, max(0.1, k - (k + 1) * y * exact[k + 1] / exact[k])) if exact[k] and of[k] else 0.5 for k in (1, 2, 3)]
        total: dict[str, int] = defaultdict(int)
        removed: dict[str, float] = defaultdict(float)
        for gram, n in level.items():
            total[gram[:-1]] += n
            removed[gram[:-1]] += cut[min(n, 3)]
        weight.update((context, removed[context] / n) for context, n in total.items())
        for gram, n in level.items():
            context = gram[:-1]
            below = probability[gram[1:]] if len(gram) > 1 else floor
            probability[gram] = (n - cut[min(n, 3)]) / total[context] + weight[context] * below
    return probability, weight


#: The number of a letter that no model knows.
UNKNOWN = 0xFFFF


class Models:
    """The models of all languages as sorted arrays."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        fits = [kneser_ney(counts[k]) for k in self.languages]
        grams = sorted(set().union(*(p for p, _ in fits), *(w for _, w in fits)) - {""}, key=len)
        place = {g: i for i, g in enumerate(grams)}
        logs, weights = np.zeros((2, len(grams), len(fits)))
        self.unknown = np.array([np.log(w.get("", 1.0) / (sum(len(g) == 1 for g in p) + 1)) for p, w in fits])
        for k, (p, w) in enumerate(fits):
            for i, g in enumerate(grams):
                weights[i, k] = np.log(w[g]) if g in w else 0.0
                if g in p:
                    logs[i, k] = np.log(p[g])
                elif len(g) == 1:
                    logs[i, k] = self.unknown[k]
                else:
                    shorter = place.get(g[1:])
                    logs[i, k] = weights[place[g[:-1]], k] + (self.unknown[k] if shorter is None else logs[shorter, k])
        # Letters are numbered, so that a few fit into a key; those that no model knows share the number of none.
        self.alphabet = np.array(sorted({ord(c) for g in grams for c in g} | {ord(START)}), dtype=np.int32)
        number = {chr(c): min(i, UNKNOWN - 1) for i, c in enumerate(self.alphabet.tolist(), 1)}
        keys = np.array([sum(number[c] << 16 * i for i, c in enumerate(reversed(g))) for g in grams], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.logs, self.weights = keys[order], logs[order].astype(np.float32), weights[order].astype(np.float32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def score_words(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in every language."""
        points = np.frombuffer("".join([START + w + END for w in words]).encode("utf-32-le"), np.int32)
        first = np.flatnonzero(points == ord(START))
        size = np.diff(np.r_[first, len(points)])
        seen = np.arange(len(points)) - np.repeat(first, size)
        place = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        letters = np.where(self.alphabet[place] == points, np.minimum(place + 1, UNKNOWN - 1), UNKNOWN).astype(np.uint64)
        keys = letters.copy()
        for back in range(1, ORDER):
            keys[back:] |= np.where(seen[back:] >= back, letters[:-back] << np.uint64(16 * back), np.uint64(0))
        keys, length = keys[seen > 0], np.minimum(seen[seen > 0] + 1, ORDER)
        total = np.zeros((len(keys), len(self.languages)), dtype=np.float32)
        left = np.arange(len(keys))
        while len(left):
            at, found = self._find(keys[left])
            total[left[found]] += self.logs[at[found]]
            left = left[~found]
            last = length[left] == 1
            total[left[last]] += self.unknown
            left = left[~last]
            at, found = self._find(keys[left] >> np.uint64(16))
            total[left[found]] += self.weights[at[found]]
            length[left] -= 1
            keys[left] &= (np.uint64(1) << (16 * length[left]).astype(np.uint64)) - np.uint64(1)
        return np.add.reduceat(total, np.r_[0, np.cumsum(size - 1)[:-1]], axis=0) if len(words) else np.zeros((0, len(self.languages)))

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text: its log probability in every language, and its number of letters and word ends."""
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.int32)
        plain = _letters()[points]
        begins = np.flatnonzero((plain != 32) & (np.r_[32, plain[:-1]] == 32))
        ends = np.flatnonzero((plain != 32) & (np.r_[plain[1:], 32] == 32)) + 1
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begins, "right")
        words = plain.tobytes().decode("utf-32-le", "replace").split(" ")
        words = [w for w in words if w]
        names = np.fromiter(map(hash, words), np.int64, len(words))
        _, first, which = np.unique(names, return_index=True, return_inverse=True)
        own = self.score_words([words[i] for i in first])
        total = np.stack([np.bincount(text, own[which, k], len(texts)) for k in range(len(self.languages))], axis=1)
        return total, np.bincount(text, ends - begins + 1, len(texts)).astype(np.int64)


def _sequences(texts: list[str]) -> Counter:
    words: Counter = Counter()
    for text in texts:
        points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        words.update(_letters()[points].tobytes().decode("utf-32-le").split())
    grams: Counter = Counter()
    for word, n in words.items():
        word = START + word + END
        for i in range(2, len(word) + 1):
            grams[word[max(0, i - ORDER) : i]] += n
    return grams


def fit_languages(labelled: DataFrame, sample: int = 400, language_column: str = "lang", text_column: str = "text") -> tuple[Models, dict[str, float]] | None:
    """Fit a model for each language of ``labelled`` and find the cross-entropy that its own texts stay under.

    A model needs only a sample: about ``sample`` whole texts of each language, three
    quarters for the letter counts and the rest for the limits. A limit is a third above the largest
    cross-entropy among the latter. Rows without language or text are left out.
    Returns None if there are no others.
    """
    rows = labelled.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, sample / n))) for k, n in sizes.items()])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    rows = rows.withColumn("draw", draw / share).where("draw < 1")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = _sequences(texts.tolist())
                yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    few = min(r for r in sizes.values()) < 8
    grams = rows.where("draw < 0.75 or " + str(few).lower()).mapInPandas(counted, "lang string, gram string, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts: dict[str, dict[str, int]] = {k: {} for k in sizes}
    for r in grams.toPandas().itertuples():
        counts[r.lang][r.gram] = r.n
    models = Models({k: v for k, v in counts.items() if v})

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total, size = models.score(batch["text"].tolist())
            at = batch["lang"].map({k: i for i, k in enumerate(models.languages)})
            known = at.notna().to_numpy() & (size > 0)
            entropy = -total[known, at[known].astype(int)] / size[known]
            yield pd.DataFrame({"lang": batch["lang"][known], "entropy": entropy})

    worst = rows.where("draw >= 0.75 or " + str(few).lower()).mapInPandas(measured, "lang string, entropy double").groupBy("lang").agg(F.max("entropy").alias("entropy"))
    limits = {r["lang"]: r["entropy"] * 4 / 3 for r in worst.collect()}
    return models, {k: limits.get(k, float("inf")) for k in models.languages}


def identify_language(docs: DataFrame, fitted: tuple[Models, dict[str, float]] | None, text_column: str = "text") -> DataFrame:
    """The language in which each whole text is most probable, by letter.

    Returns ``row`` (a struct of all columns), ``lang_pred``, ``score`` (that language's
    share of the probability, with long texts counted as 50 letters), ``cross_entropy`` and
    ``accepted``: whether the cross-entropy stays under the language's limit, which is wider
    for few letters, as a name or a key weighs more there. A null
    text, one without a letter, and every text if nothing was fitted, is ``und``, has
    score 0 and isn't accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            n = batch.num_rows
            lang, score, entropy, accepted = np.full(n, "und", dtype=object), np.zeros(n), np.full(n, np.nan), np.zeros(n, dtype=bool)
            if shared.value:
                models, limits = shared.value
                total, size = models.score(batch.column("text").fill_null("").to_pylist())
                some = size > 0
                per_letter = total[some] / size[some, None]
                best = per_letter.argmax(axis=1)
                entropy[some] = -per_letter.max(axis=1)
                lang[some] = np.array(models.languages, dtype=object)[best]
                score[some] = 1 / np.exp((per_letter + entropy[some, None]) * np.minimum(size[some], 50)[:, None]).sum(axis=1)
                accepted[some] = entropy[some] <= np.array([limits[k] for k in models.languages])[best] + ALLOWANCE / size[some]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(lang, pa.string()), pa.array(score), pa.array(entropy, from_pandas=True), pa.array(accepted)], ["row", "lang_pred", "score", "cross_entropy", "accepted"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(named, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, cross_entropy double, accepted boolean")
