"""Corpus operators on small made-up rows, odd ones included, against plain versions."""

import math
import os
import random
from pathlib import Path
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlens.llm import warc
from gridlens.llm.byte_bpe import decode, encode
from gridlens.llm.components import connected_components
from gridlens.llm.host_rules import judge_hosts
from gridlens.llm.language import fit_languages, identify_language
from gridlens.llm.near_duplicates import fingerprint, near_duplicate_groups
from gridlens.llm.packing import pack, pack_ids, plan_sequences, tokenizer_and_known_words, word_ids
from gridlens.llm.repeats import remove_repeats
from gridlens.llm.secrets import find_secrets, listed
from gridlens.llm.term_fingerprints import fingerprint as term_fingerprint
from gridlens.llm.term_fingerprints import lexicon, likeness
from gridlens.llm.word_model import score_texts

PASSAGE = " ".join(f"word{i}" for i in range(30))
SCHEMA = "doc_id bigint, text string, row string, id string"
# Made-up documents: copies, a repeated row, nulls, no words, one word many times, and clashing column names.
ROWS = [
    (1, f"first {PASSAGE} tail", "a", "x"),
    (2, f"{PASSAGE} second\nline", "a", "x"),
    (2, f"{PASSAGE} second\nline", "a", "x"),
    (3, None, None, None),
    (4, " \n\t ", "a", "x"),
    (5, "same " * 70, "b", None),
    (None, f"no id {PASSAGE}", "b", "y"),
    (6, "Ünï çode 中文 'tis it's 12 apples", "b", "y"),
    (2, "another text with the id of others", "b", "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_removal(rows, window):
    """Words removed, by checking every window against all earlier ones."""
    seen, removed = set(), {}
    for doc, text in sorted({(r[0] if r[0] is not None else 2**63, r[1] or "") for r in rows}):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone |= set(range(i, i + window))
            seen.add(key)
        removed[doc, text] = len(gone)
    return removed


def test_repeats_equal_plain_removal(docs, empty):
    expected = plain_removal(ROWS, 20)
    found = remove_repeats(docs, window=20).collect()
    assert len(found) == len(ROWS)
    for r in found:
        doc = r["row"]["doc_id"]
        assert r["n_removed"] == expected[doc if doc is not None else 2**63, r["row"]["text"] or ""]
        assert len((r["kept_text"] or "").split()) == r["n_words"] - r["n_removed"]
    assert remove_repeats(empty).count() == 0


def test_near_duplicates_group_copies(docs, empty):
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(ROWS)
    blank = {r["component_id"] for r in found if r["fingerprint"] == 0}
    assert blank == {3}
    assert fingerprint(b"Some Words here", 4) == fingerprint(b"some words\nhere", 4)
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_chains_and_pairs(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (9, 8), (3, 7), (20, 7), (5, 5), (None, 4)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 7: 1, 20: 1, 8: 8, 9: 8}


def test_packing_fills_sequences_without_gaps(docs, empty):
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = pack(docs, tokenizer, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert (rows["start"] == 0).sum() == len(ROWS)
    assert pack(empty, tokenizer).count() == 0


def test_plan_uses_every_piece_once_and_finds_full_combinations():
    counts = {7: 3, 5: 4, 3: 5, 2: 1}
    plan = plan_sequences(counts, 10)
    assert Counter({n: sum(p[2] * p[5] for p in plan if p[0] == n) for n in counts}) == Counter(counts)
    assert max(p[3] + p[5] for p in plan) == math.ceil(sum(n * k for n, k in counts.items()) / 10)


def test_byte_tokens_decode_to_the_text(docs, empty):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    texts = [r["decoded"].decode() for r in decode(encode(docs, ranks), ranks).collect()]
    assert Counter(texts) == Counter(r[1] or "" for r in ROWS)
    assert encode(empty, ranks).count() == 0


def test_archives_store_equal_pages_once(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c d", None), (4, "http://e", "other")], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives", date="2024-01-01T00:00:00Z")
    rows = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert rows["<urn:page:1>"]["refers_to"] == "<urn:page:2>" and rows["<urn:page:1>"]["payload_bytes"] == 9
    assert rows["<urn:page:2>"]["payload"] == "<p>é</p>".encode() and rows["<urn:page:3>"]["payload_bytes"] == 0
    assert all(r["damage"] is None for r in rows.values()) and len(rows) == 4


def test_salvage_finds_records_after_damage():
    # Deliberately corrupted archive: junk between records, a member cut short and one with a changed byte.
    good = [warc.member(warc.record(i, None, b"page %d " % i * 20, None, "2024-01-01T00:00:00Z")) for i in range(5)]
    plain = warc.record(9, None, b"text", None, "2024-01-01T00:00:00Z")
    data = good[0] + b"junk" + good[1] + good[2][:40] + plain + good[3][:60] + bytes([good[3][60] ^ 255]) + good[3][61:] + good[4]
    rows = list(warc.salvage(data))
    assert [r["record_id"] for r in rows if "record_id" in r] == [f"<urn:page:{i}>" for i in (0, 1, 9, 4)]
    assert [r["length"] for r in rows if r.get("damage")] == [4, 40, len(good[3])]
    assert sum(r["length"] for r in rows) == len(data)


def test_salvage_keeps_intact_records_of_a_damaged_member():
    # Deliberately corrupted archives: several records in one member, one of them changed, or the member cut short or overwritten.
    records = [warc.record(i, None, random.Random(i).randbytes(3000), None, "2024-01-01T00:00:00Z") for i in range(5)]
    changed = records[2][:-10] + b"######" + records[2][-4:]
    whole, after = warc.member(b"".join(records)), warc.member(records[0])
    for data, kept in (
        (warc.member(b"".join([*records[:2], changed, *records[3:]])), [0, 1, 3, 4]),
        (whole[: len(whole) // 2], [0, 1]),
        (whole[: len(whole) // 2] + after, [0, 1, 0]),
    ):
        rows = list(warc.salvage(data))
        assert [r["record_id"] for r in rows if "record_id" in r] == [f"<urn:page:{i}>" for i in kept]
        assert sum("damage" in r for r in rows) == 1


def test_secrets_and_their_owners(spark, empty):
    # Made-up credentials.
    live, example = "Zx9" + "aB3d" * 6, "Ab1" + "eX4m" * 6
    rows = [(i, f"é key {example}", f"repo{i}", f"owner{i}") for i in range(5)]
    rows += [(10, f'é password = "hunter22" and {live}', "r", "o"), (11, None, None, None), (12, "token=abc", "r", "o")]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA), F.col("row"), F.col("id")).select("doc_id", listed(F.col("spans")).alias("spans"))
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert spans[10] == f"assign:2:22,owned:28:{28 + len(live)}"
    assert {v for k, v in spans.items() if k != 10} == {""}
    assert find_secrets(empty, F.col("row"), F.col("id")).count() == 0


def test_copies_of_one_owner_keep_its_key_secret(spark):
    # Made-up credential.
    rows = [(i, "key Zx9" + "aB3d" * 6, None, "owner") for i in range(10)]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA), None, F.col("id"))
    assert [r["n"] for r in found.select(F.size("spans").alias("n")).collect()] == [1] * 10


def test_keys_of_any_alphabet_are_candidates(spark):
    # The published example key of a cloud service, and made-up ones; the last two texts hold no key.
    keys = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "9F86D081884C7D659A2FEAA0C55AD015", "q7x2m9k4z8w1v5t3r6p0n2b4", "aB3+dE5/fG7hI9jK1lM3nO5pQ7==", "key-3ax6xnjp29jd6fds4gc373sgvjx"]
    rows = [(i, f"use {k} here", None, f"owner{i}") for i, k in enumerate([*keys, "all-the-news-of-2021-and-2022", "articles/2021/05/all-the-news"])]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA), None, F.col("id")).select("doc_id", listed(F.col("spans")).alias("spans"))
    assert {r["doc_id"]: r["spans"] for r in found.collect()} == {i: f"owned:4:{4 + len(k)}" for i, k in enumerate(keys)} | {5: "", 6: ""}


def test_languages_of_held_out_texts(spark, empty):
    # Made-up labelled sentences.
    english, german = "the weather there is rather cold this week", "das Wetter ist hier diese Woche ziemlich kalt"
    rows = [(i, f"{(english, german)[i % 2]} {i}", ("en", "de")[i % 2], None) for i in range(40)]
    fitted = fit_languages(spark.createDataFrame(rows, SCHEMA), language_column="row")
    texts = spark.createDataFrame([(1, "this is the other weather", None, None), (2, "diese Woche ist das Wetter kalt", None, None), (3, None, None, None), (4, "12 !", None, None)], SCHEMA)
    found = {r["row"]["doc_id"]: r["lang_pred"] for r in identify_language(texts, fitted).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert fit_languages(empty, language_column="row") is None
    assert identify_language(texts, None).where("lang_pred <> 'und'").count() == 0


def test_short_texts_with_keys_or_numbers_stay(spark):
    # Made-up labelled sentences and keys, and random letters.
    english, german = "the weather there is rather cold this week and the wind is strong", "das Wetter ist hier diese Woche ziemlich kalt und der Wind ist stark"
    rows = [(i, f"{(english, german)[i % 2]} {i}", ("en", "de")[i % 2], None) for i in range(40)]
    fitted = fit_languages(spark.createDataFrame(rows, SCHEMA), language_column="row")
    short = ["the wind is cold f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda", "der Wind ist kalt 12 345 678", "this week the weather is strong", "Woche 7: 9b0b3c6a43eb78aa99cbd7049c572391"]
    junk = "".join(random.Random(1).choices("bcdfghjklmnpqrstvwxyz ", k=2000))
    texts = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*short, junk])], SCHEMA)
    assert {r["row"]["doc_id"]: r["accepted"] for r in identify_language(texts, fitted).collect()} == {0: True, 1: True, 2: True, 3: True, 4: False}


def test_hosts_that_mostly_fail_lose_all(spark, empty):
    good = " ".join(f"word{i}" for i in range(20))
    rows = [(i, good, "fine", None) for i in range(30)] + [(100 + i, "too short" if i else good, "bad", None) for i in range(30)] + [(200, good, None, None), (201, None, None, None)]
    found = {r["doc_id"]: r["kept"] for r in judge_hosts(spark.createDataFrame(rows, SCHEMA), F.col("row")).collect()}
    assert [k for k, kept in sorted(found.items()) if kept] == [*range(30), 200]
    assert judge_hosts(empty, F.col("row")).count() == 0


def test_scores_are_log_probabilities(docs, empty):
    found = score_texts(docs, F.lit(True)).toPandas()
    assert len(found) == len(ROWS) and (found["score"] < 0).all() and (found["n_known"] == found["n_tokens"]).all()
    assert found["n_tokens"].sum() == found["train_tokens"].iloc[0] == sum(len((r[1] or "").split()) + 1 for r in ROWS)
    assert score_texts(docs, F.lit(False)).where("score <> 0 or base_score <> 0").count() == 0
    assert score_texts(empty, F.lit(True)).count() == 0


def test_term_fingerprints_of_equal_texts_are_equal(docs):
    pairs = docs.select("doc_id", "text", F.col("text").alias("other"))
    found = term_fingerprint(pairs, lexicon(docs, most_share=0.5), ["text", "other"]).select("text", "other", likeness(F.col("text"), F.col("other")).alias("near")).collect()
    assert len(found) == len(set(ROWS)) and all(r["text"] == r["other"] and r["near"] == 1 for r in found)


def test_near_copies_in_a_large_group_stay_alike(spark):
    words = [[f"w{i * 7 % 997}x{j}" for j in range(60)] for i in range(200)]
    shared = [f"shared{j}" for j in range(60)]
    copies = [[*shared[:i % 50], f"w{i * 7 % 997}x1", f"w{i * 7 % 997}x2", *shared[i % 50 + 2 :]] for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([*words, *copies])], "doc_id long, text string")
    prints = term_fingerprint(docs, lexicon(docs), ["text"]).select("row.doc_id", "text")
    following = prints.select((F.col("doc_id") - 1).alias("doc_id"), F.col("text").alias("next"))
    near = {r["doc_id"]: r["near"] for r in prints.join(following, "doc_id").select("doc_id", likeness(F.col("text"), F.col("next")).alias("near")).collect()}
    assert min(near[i] for i in range(200, 299)) >= 0.5 and max(near[i] for i in range(199)) == 0


def test_every_term_counts_whatever_the_length(spark):
    text = " ".join(f"term{j}" for j in range(400))
    rows = [(1, text), (2, f"{text} {text} {text}"), (3, text), (3, text), *((4 + j, f"{text} only{j // 2}") for j in range(40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in term_fingerprint(docs, lexicon(docs, most_share=1.0), ["text"]).select("row.doc_id", "text").collect()}
    assert found[1] == found[2] == found[3] and len(found) == 43
    assert all(sum(a != b for a, b in zip(found[1], found[4 + j])) == 1 for j in range(40))


def test_words_encoded_jointly_have_their_own_ids():
    tokenizer, _ = tokenizer_and_known_words(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    for words in (["don't", "Ünïcode", "12,5", "́", "字"], ["a\0", "\0", "b"], []):
        alone = [pack_ids(*tokenizer.encode(w, add_special_tokens=False).ids) for w in words]
        assert word_ids(tokenizer, [w.encode() for w in words]) == alone


def test_rare_letters_change_no_other_text(spark):
    """U+20002 ends in the 16 bits of the mark that starts a word."""
    labelled = [(w * 3 + " ", lang) for lang, words in (("a", ["papa", "pipa", "pappi"]), ("b", ["\U00020003to", "toto", "tutto"])) for w in words * 5]
    models, _ = fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    texts = ["papa pipa", "toto tutto", "\U00020003to", "papi"]
    alone, _ = models.score(texts)
    with_rare, _ = models.score([*texts[:2], "\U00020002 a\U00020002b \U0010FFFF", *texts[2:]])
    assert (with_rare[[0, 1, 3, 4]] == alone).all()
    assert [models.languages[i] for i in alone.argmax(axis=1)] == ["a", "b", "b", "a"]
