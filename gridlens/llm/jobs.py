"""Jobs that apply the corpus operators to a folder of Parquet tables.

Each job takes a Spark session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.byte_bpe import decode, encode
from gridlens.llm.host_rules import judge_hosts
from gridlens.llm.language import fit_languages, identify_language
from gridlens.llm.near_duplicates import near_duplicate_groups
from gridlens.llm.near_vectors import near_vector_groups
from gridlens.llm.packing import pack
from gridlens.llm.repeats import remove_repeats
from gridlens.llm.repetitions import collapse_repetitions
from gridlens.llm.secrets import find_secrets, listed
from gridlens.llm.warc import read_archives, write_archives
from gridlens.llm.word_model import score_texts
from gridlens.plans.store import new_run_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, at most four differing bits."""
    groups = near_duplicate_groups(_documents(spark, folder), shingle=4, bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a hash of the rest."""
    kept = remove_repeats(_documents(spark, folder).select("doc_id", "text"), window=20)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, alone and with all of their source."""
    return judge_hosts(_documents(spark, folder), F.col("source"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 4,096 tokens packed from all documents."""
    return pack(_documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", capacity=4096, end_id=1)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document and the bytes they decode to, as hashes."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    ids = encode(_documents(spark, folder).select("doc_id", "text"), ranks)
    digests = ids.select("ids", "row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return decode(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = _documents(spark, folder)
    named = identify_language(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return named.select("row.doc_id", "lang_pred", "score", "cross_entropy", "accepted").withColumn("held_out", held_out)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, each owned by its source."""
    found = find_secrets(_documents(spark, folder), repository=None, owner=F.col("source"))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back: a catalogue with a row for each page."""
    path = f"{new_run_dir(spark)}/archives"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path, date=datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = read_archives(spark, path, payload=False)
    page = [F.regexp_extract(c, r"urn:page:(-?\d+|)", 1).try_cast("bigint") for c in ("record_id", "refers_to")]
    return records.select(page[0].alias("page_id"), "payload_bytes", F.substring("payload_digest", 6, 32).alias("payload_digest"), F.col("warc_type").alias("record_type"), page[1].alias("refers_to"), "damage")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_texts(_documents(spark, folder), training=~held_out).withColumn("held_out", held_out)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of each document that repeat themselves: how many, which repeats most often, and hashes of all and of the text without them."""
    found = collapse_repetitions(docs.select("doc_id", "text"))
    # Runs are sorted, so the first of equally repetitive ones stays.
    most = F.expr("aggregate(runs, get(runs, 0), (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
    every = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = found.select("row.doc_id", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"), F.sha2(every, 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.9)
