"""Spelling variants against a comparison of all pairs (all texts are made up)."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gridlens.llm import spelling
from gridlens.llm.spelling import one_edit, spelling_groups


def near(a, b):
    """Whether one inserted, deleted or replaced letter leads from one word to the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(texts, shortest=6, least=5):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c < "\x80" else c for c in w) for w in runs if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    forms, rows = {}, []
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        if others and -others[0][0] >= 5 * n:
            forms[word] = others[0][1]
        rows.append((word, n, len(others)))
    found = []
    for word, n, others in rows:
        root = word
        while root in forms:
            root = forms[root]
        found.append((word, forms.get(word), root, n, others, counts.get(forms.get(word))))
    return sorted(found)


def some_words(rng, alphabet, number):
    words = {"".join(rng.choices(alphabet, k=rng.randrange(3, 11))) for _ in range(number)}
    for word in list(words):
        i = rng.randrange(len(word))
        words |= {word[:i] + word[i + 1 :], word[:i] + rng.choice(alphabet) + word[i:]}
    return sorted(words)


def test_matching_in_sorted_lists():
    rng = random.Random(5)
    lists = [some_words(rng, "abß", 60), ["", "a", "aa"], some_words(rng, "ab", 30), ["x" * 3000, "x" * 3001]]
    words = [w for part in lists for w in part]
    first = np.zeros(len(words), bool)
    first[np.cumsum([0, *map(len, lists[:-1])])] = True
    which = np.cumsum(first)
    found = sorted(zip(*(x.tolist() for x in one_edit(words, first, np.arange(len(words))))))
    assert found == [(i, j) for i in range(len(words)) for j in range(len(words)) if which[i] == which[j] and near(words[i], words[j])]


@pytest.mark.parametrize("tile", [1 << 17, 10])
def test_groups_equal_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(6)
    words = some_words(rng, "abcé", 120)
    texts = [" ".join(rng.choices(words, weights=[5.0 ** (i % 5) for i in range(len(words))], k=300)) for _ in range(60)]
    texts += ["chainaa " * 5 + "chainab " * 25 + "chaincb " * 125, None, "", "Éclair " * 5 + "éclair " * 5 + "SECOND×word-Second " * 3, "y" * 70000 + " ", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int").repartition(4)
    found = sorted(map(tuple, spelling_groups(docs).collect()))
    assert found == plain_groups(texts)
    assert any(form and form != root for _, form, root, *_ in found)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("short words",)], "text string")
    assert spelling_groups(docs).count() == 0
    assert spelling_groups(docs.where("false")).count() == 0
