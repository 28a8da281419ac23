"""Fingerprints of the terms that tell documents apart (I-Match).

Terms in a band of inverse document frequency form the lexicon. It is split at
random into subsets, and a document's fingerprint has for each subset a hash of
all the document's distinct terms in it. Where it has none, its more frequent terms
stand in, so that the copies in a large group keep the wording they share. Texts
that share much of their wording agree in some subsets. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import text_key
from gridlens.plans.store import new_run_dir, write_table

SUBSETS = 16
#: Entries up to which a lexicon is sent to every task: about 40 MB.
SENT_TERMS = 1_000_000
SPLIT = r"[\x20\x09-\x0D]+"


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), SPLIT))


def lexicon(docs: DataFrame, least_documents: int = 2, most_share: float = 0.02, least_share: float = 0.0001, text_column: str = "text") -> DataFrame:
    """Hashes (``term``) of the terms that enough documents have, and whether more than the share ``most_share`` have them (``frequent``).

    In inverse document frequency, ln(documents / documents with the term), the others are the band from
    ln(1 / most_share) to ln(1 / least_share). In a small corpus both bounds are at least
    ``least_documents``. As a term needs a share of the documents, the lexicon doesn't grow with their
    number: it has at most the mean number of a document's terms / ``least_share`` entries, in practice far fewer.
    It is stored, so joins know its size.
    """
    documents = docs.count()
    least, most = max(least_documents, documents * least_share), max(least_documents, int(documents * most_share))
    terms = docs.select(F.explode(_terms(F.col(text_column).cast("string"))).alias("word")).where("word <> ''")
    counts = terms.select(F.xxhash64("word").alias("term")).groupBy("term").count().where(F.col("count") >= least)
    return write_table(counts.select("term", (F.col("count") > most).alias("frequent")), f"{new_run_dir(docs.sparkSession)}/lexicon")


def fingerprint(docs: DataFrame, terms: DataFrame, text_columns: list[str], id_column: str = "doc_id") -> DataFrame:
    """Fingerprint some text columns of each row.

    Returns ``row`` (a struct of the other columns, which must be of types that Spark groups by) and an
    array of strings for each text column, under its name: a hash for each subset of the lexicon, of the text's
    terms in the band or else of its frequent ones, empty if it has neither. If all are empty, a hash of
    the text stands in the last place. Null texts count as empty. Repeated rows (by id and texts) give one row.

    A lexicon of up to ``SENT_TERMS`` entries reaches every task, where a document's terms are summed up at
    once, so one row of totals a document is shuffled. For a larger one the terms are shuffled.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in text_columns])
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in text_columns]
    own = ["number", "key", "row", "texts"]
    rows = docs.select(
        F.monotonically_increasing_id().alias("number"), F.xxhash64(id_column, *map(text_key, text)).alias("key"), others.alias("row"),
        F.array(*map(text_key, text)).alias("texts"), F.array(*text).alias("text"),
    )
    rows = rows.select(*own, F.posexplode("text").alias("which", "text"))  # apart from the above, so a row's texts share its number
    # A first entry without a word keeps texts that have no known term.
    words = F.explode(F.concat(F.array(F.lit(None).cast("string")), _terms(F.col("text")))).alias("word")
    rows = rows.select(*own, "which", words).withColumn("term", F.when(F.col("word").isNull(), F.xxhash64("number", "which")).otherwise(F.xxhash64("word")))
    terms = F.broadcast(terms) if terms.count() <= SENT_TERMS else terms
    known = rows.join(terms, "term", "left").where("word is null or frequent is not null")
    # Totals are exclusive ors of the terms' hashes: those in the band in the upper half, frequent ones in the lower.
    part = F.expr("if(word is null, 0L, if(frequent, term & 2147483647, shiftleft(term & 2147483647, 32)))")
    known = known.select(*own, F.expr(f"which * {SUBSETS} + int(shiftrightunsigned(term, 40) & {SUBSETS - 1})").alias("place"), part.alias("part"))
    totals = [F.bit_xor(F.when(F.col("place") == p, F.col("part")).otherwise(F.lit(0).cast("bigint"))) for p in range(len(text) * SUBSETS)]
    found = known.groupBy(*own).agg(*[t.alias(f"total{p}") for p, t in enumerate(totals)])

    def hashes(i: int, c: str) -> Column:
        ordered = F.array(*[F.col(f"total{p}") for p in range(i * SUBSETS, (i + 1) * SUBSETS)])
        chosen = F.transform(ordered, lambda t, s: F.when(t == 0, "").otherwise(F.substring(F.hex(F.xxhash64(s, F.when(t >= 1 << 32, F.shiftright(t, 32)).otherwise(t))), -4, 4)))
        whole = F.when(F.forall(ordered, lambda t: t == 0), F.hex(F.col("texts")[i])).otherwise("")
        return F.concat(chosen, F.array(whole)).alias(c)

    return found.select("key", "row", *[hashes(i, c) for i, c in enumerate(text_columns)]).dropDuplicates(["key"]).drop("key")


def likeness(a: Column, b: Column) -> Column:
    """Of the places that either fingerprint fills, the share in which they agree."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    filled = F.size(F.filter(pairs, lambda p: (p["a"] != "") | (p["b"] != "")))
    return F.size(F.filter(pairs, lambda p: (p["a"] != "") & (p["a"] == p["b"]))) / filled
