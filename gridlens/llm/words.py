"""Word arrays over many texts at once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

from gridlens.llm.batches import mix


def word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for every word of all texts in turn, and how many words each text has.

    Words are what ASCII white space separates.
    """
    words = [t.split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, counts.sum()), counts


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for every window of ``size`` names, made of windows that double in size."""
    total, done, power, span = None, 0, names, 1
    while span <= size:
        if size & span:
            part = power[done : len(power)]
            total = part if total is None else mix(total[: len(part)], part)
            done += span
        power = mix(power[: max(0, len(power) - span)], power[span:])
        span *= 2
    return total[: max(0, len(names) - size + 1)]


def covered(starts: np.ndarray, length: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the spans."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(steps[:n]) > 0
