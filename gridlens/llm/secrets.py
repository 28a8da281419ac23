"""Secrets in texts, told apart by who else has them.

Patterns find passwords, access keys and hexadecimal keys. Other strings that look
like tokens are candidates only. How many repositories and owners have the same
candidate separates examples that are copied everywhere from live credentials of
one owner. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import text_key

#: Kind, pattern, group that must be long enough, and its least length.
PATTERNS = (
    ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
PADDING = r"(?:={1,2}(?![A-Za-z0-9_+/=-]))?"
#: Longer runs of token characters: with letters of both cases and a digit, or a letter next to a digit (words and numbers joined by hyphens have neither), and Base64 with its + and /.
CANDIDATES = (
    ("owned", r"((?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})(?:(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])|(?=[A-Za-z0-9_-]*?(?:[A-Za-z][0-9]|[0-9][A-Za-z])))[A-Za-z0-9_-]{20,}" + PADDING + ")", 20),
    ("owned", r"((?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{20})(?=[A-Za-z0-9]*[+/])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{20,}" + PADDING + ")", 20),
)


def _spans(text: Column, kind: str, pattern: str, least: int) -> Column:
    """All matches as structs ``start, kind_order, kind, end, value``; what lies between the matches tells where they are."""
    order = [p[0] for p in (*PATTERNS, *CANDIDATES)].index(kind)
    between = F.split(text, pattern, -1)
    matches, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, 1))
    zero = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int,value:string>>").alias("spans"))

    def add(found: Column, part: Column) -> Column:
        start = found["end"] + F.length(part["between"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("end"), F.when(F.length(part["value"]) >= least, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    parts = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("match"), values.alias("value"))
    return F.when(text.rlike(pattern), F.aggregate(parts, zero, add, lambda found: found["spans"])).otherwise(zero["spans"])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, repository: Column | None, owner: Column, most_owners: int = 1, most_repositories: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find secrets in whole texts.

    What the patterns find is always a secret. Another token-like string is one if at most
    ``most_owners`` owners and ``most_repositories`` repositories have it; the same string
    under more of them is an example. If ``repository`` is None, only owners count, so copies
    of a document don't turn its keys into examples. Returns the id, ``text_key``, ``base`` and ``spans``
    for each row: arrays of ``start, kind_order, kind, end, value``, in code points,
    ordered by start and kind. ``spans`` has the base ones too. A null text has none.
    Null owners and repositories count as one more each.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    repository = F.lit("") if repository is None else repository
    base = F.array_sort(F.concat(*[_spans(text, *p) for p in PATTERNS]))
    rows = docs.select(F.col(id_column).alias("id"), text_key(F.col(text_column)).alias("text_key"), base.alias("base"))
    candidates = docs.where(text.rlike("|".join(c[1] for c in CANDIDATES))).select(
        F.col(id_column).alias("id"), text_key(F.col(text_column)).alias("text_key"), F.coalesce(repository.cast("string"), F.lit("")).alias("repository"), F.coalesce(owner.cast("string"), F.lit("")).alias("owner"), F.explode(F.array_distinct(F.concat(*[_spans(text, *c) for c in CANDIDATES]))).alias("span")
    ).withColumn("value", F.sha2("span.value", 256))
    spread = candidates.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    owned = candidates.join(spread.where((F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)), "value", "left_semi")
    owned = owned.groupBy("id", "text_key").agg(F.collect_set("span").alias("more")).withColumnsRenamed({"id": "other_id", "text_key": "other_key"})
    found = rows.join(owned, rows["id"].eqNullSafe(owned["other_id"]) & (rows["text_key"] == owned["other_key"]), "left")
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return found.select(F.col("id").alias(id_column), "text_key", "base", spans.alias("spans"))
