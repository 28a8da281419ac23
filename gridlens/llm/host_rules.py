"""Text quality rules judged by document and by host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import by_size, utf8
from gridlens.llm.words import covered, window_names, word_names
from gridlens.plans.store import new_run_dir, write_table

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What a document fails; the first two reject it whatever its host does.
RULES = {
    "few_words": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "20 * n_dup_lines > n_words",
}
BASE_RULES = ("few_words", "repetitive")
#: The documents of one host meet its verdict in so many groups, so that a large host isn't one task's work.
GROUPS = 64


def _without(text: bytes, drop: bytes) -> int:
    return len(text) - len(text.translate(None, drop))


def text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Count a text's words, their code points, symbols, repeated lines and words in repeated five-word windows.

    Returns ``row`` (all columns but the text) and the counts. A null text has none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            texts = utf8(batch.column("text"))
            names, n_words = word_names(texts)
            text = np.repeat(np.arange(len(texts)), n_words)
            at = np.flatnonzero(text[WINDOW - 1 :] == text[: max(0, len(text) - WINDOW + 1)])
            windows = np.stack([text[at].astype(np.uint64), window_names(names, WINDOW)[at]])
            order = np.lexsort(windows[::-1])
            same = (windows[:, order[1:]] == windows[:, order[:-1]]).all(axis=0)
            again = at[order[np.r_[False, same] | np.r_[same, False]]] if len(at) else at
            repeated = np.bincount(text[covered(again, WINDOW, len(text))], minlength=len(texts))
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            columns = [n_words, [len(t.decode()) - _without(t, SPACE) for t in texts], [_without(t, SYMBOLS) for t in texts], [len(x) - len(set(x)) for x in lines], repeated]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, pa.int64()) for c in columns)], ["row", *COUNTS])

    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    rows = docs.select(others.alias("row"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(counted, f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def judge_hosts(docs: DataFrame, host: Column, most_failures: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep documents that pass the base rules and whose host mostly passes every rule.

    Failures of each rule are counted by host. A beta prior fitted to all hosts'
    rates shrinks each rate, so a host with few documents is judged by what hosts
    are like. A host with a shrunk rate above ``most_failures`` for some rule loses
    all its documents. Documents without a host are judged alone. Returns the id, the
    counts, ``host``, ``base_failed``, ``host_rate`` (its largest shrunk rate) and
    ``kept`` for each row.
    """
    counts = text_counts(docs.select(F.col(id_column).alias("id"), host.cast("string").alias("host"), F.col(text_column).alias("text")))
    judged = counts.select("row.id", "row.host", *COUNTS, *[F.expr(r).alias(k) for k, r in RULES.items()])
    judged = write_table(judged, f"{new_run_dir(docs.sparkSession)}/text-counts")
    hosts = judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *[F.sum(F.col(k).cast("double")).alias(k) for k in RULES])
    moments = hosts.agg(*[F.struct(F.avg(F.col(k) / F.col("n")).alias("mean"), F.var_pop(F.col(k) / F.col("n")).alias("spread")).alias(k) for k in RULES]).first()
    shrunk = []
    for k in RULES:
        mean, spread = moments[k]["mean"] or 0.0, moments[k]["spread"] or 0.0
        weight = min(1000.0, max(1.0, mean * (1 - mean) / spread - 1)) if spread else 1000.0
        shrunk.append((F.col(k) + mean * weight) / (F.col("n") + weight))
    rates = hosts.select("host", F.greatest(*shrunk).alias("host_rate"))
    base = F.expr(" or ".join(BASE_RULES))
    passes = ~base & (F.coalesce("host_rate", F.lit(0.0)) <= most_failures)
    judged = judged.withColumn("part", F.pmod(F.xxhash64("id", *COUNTS), F.lit(GROUPS)).cast("int"))
    rates = rates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    return judged.join(rates, ["host", "part"], "left").select(F.col("id").alias(id_column), "host", *COUNTS, base.alias("base_failed"), "host_rate", passes.alias("kept"))
