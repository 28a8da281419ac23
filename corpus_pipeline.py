"""A training corpus from raw documents: language, near copies, repeats, secrets, packing.

Each stage takes a session, the documents the stage before kept, and the folder of
tables; all but the last return the columns of ``documents``. ``run`` applies them in turn.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.batches import text_key
from gridlens.llm.language import fit_languages, identify_language
from gridlens.llm.near_duplicates import near_duplicate_groups
from gridlens.llm.packing import pack
from gridlens.llm.repeats import remove_repeats
from gridlens.llm.secrets import find_secrets
from gridlens.plans.store import new_run_dir, write_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or unlike every language that the labels teach."""
    return identify_language(docs, fit_languages(docs)).where("accepted").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle=4, bits=4)
    kept = groups.groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    keyed = docs.withColumn("text_key", text_key(F.col("text")))
    keyed = keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed["text_key"] == kept["kept_key"]), "left_semi")
    turn = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("doc_id"))
    return keyed.withColumn("turn", turn).where("turn = 1").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 20 words and more that occur earlier; documents with nothing left go."""
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept_text"))
    cleaned = remove_repeats(docs, window=20).where("n_removed = 0 or kept_text <> ''")
    return cleaned.select("row.*", text.alias("kept")).withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put ``[secret]`` in the place of every secret; all documents stay."""
    found = find_secrets(docs, repository=None, owner=F.col("source")).where("size(spans) > 0")
    found = found.select(F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key"), "spans").dropDuplicates(["other_id", "other_key"])
    keyed = docs.withColumn("text_key", text_key(F.col("text")))
    joined = keyed.join(found, keyed["doc_id"].eqNullSafe(found["other_id"]) & (keyed["text_key"] == found["other_key"]), "left")
    masked = F.expr("""
        aggregate(spans, struct(0 as at, '' as out),
          (done, s) -> if(s.start < done.at, struct(greatest(done.at, s.end) as at, done.out as out),
            struct(s.end as at, concat(done.out, substring(text, done.at + 1, s.start - done.at), '[secret]') as out)),
          done -> concat(done.out, substring(text, done.at + 1)))""")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked)
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of at most 4,096."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", capacity=4096, end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what a stage returns is stored before the next one reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark)
    for place, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/stage-{place}")
    return docs
