"""Secrets, licences, benchmark passages, fingerprints, toxicity, and the pipeline over them."""

from __future__ import annotations

import random
from importlib.resources import files

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supplyscore.llm import fingerprint, toxicity
from supplyscore.llm.corpus import STEP_BYTES, map_texts, text_udf
from supplyscore.llm.decontaminate import find_overlaps
from supplyscore.llm.licences import find_notices, scan_licences, summarise, whole_library
from supplyscore.llm.secret_scan import describe, find_secrets, redact, scan_secrets

# Credentials made up for the test.
SECRETS = {
    "password=abcdefghijkl": "assign:0:21",
    "API_KEY: 'abcdefghijk'": "",  # eleven characters
    "token = secret=abcdefghijklmn": "assign:0:29",
    "é AKIAABCDEFGHIJKLMN": "access:2:20",
    "0123456789abcdef0": "hex:0:17",
    "key qX7bZ2mK9pLw4RtY8vNc": "entropy:4:24",
    "a bare key-3ax6xnjp29jd6fds4gc373sgvjxteol0": "entropy:7:43",
    "seed K5QW4Z3BMFZTIL7NNB2XE6LDOVZGS5DZ": "entropy:5:37",
    "123e4567-e89b-12d3-a456-426614174000": "",
    "/orders/id=123e4567-e89b-12d3-a456-426614174000": "",
    "/opt/tools/devtoolset-3/root/usr/lib64/perl5": "",
    "REPORT-2024-01-15-VERSION-2-FINAL": "",
    "thisisaverylongwordwithanumber2": "",
    "thisisaverylongwordwithoutdigits": "",
    "": "",
}


@pytest.mark.parametrize("text", SECRETS)
def test_secrets(text):
    assert describe(find_secrets(text)) == SECRETS[text]


def test_redacted_text_has_no_secrets():
    text = "a password=abcdef0123456789abcdef b AKIAABCDEFGHIJKLMN"
    assert redact(text) == "a [secret] b [secret]" and redact(None) is None


def test_licences_by_word():
    text = "It is CC-BY. All rights reserved; all rights RESERVED. The GNU General Public License"
    found = find_notices(text)
    words = [w.strip(".;").lower() for w in text.replace("-", " ").split()]
    phrases = [["cc", "by"], ["general", "public", "license"], ["all", "rights", "reserved"]]
    expected = [(i, p) for i in range(len(words)) for p, phrase in enumerate(phrases) if words[i : i + len(phrase)] == phrase]
    assert found.n_words == len(words) and sorted(found.phrases) == sorted(expected)
    assert find_notices("This work is licensed under the GNU General Public License, version 3.").cover["gpl-notice"] == 1
    assert find_notices(None) == (0, [], {})


LICENCES = {
    "Released under the MIT License.": "mit",
    "This work is licensed under the MIT License": "mit",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Distributed under the terms of the GNU Lesser General Public License": "gpl,lgpl-notice",
    "This work is licensed under the Unheard-of License, version 3.": "",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
}


@pytest.mark.parametrize("text", LICENCES)
def test_licence_is_told_from_others(text):
    assert summarise(text)[5] == LICENCES[text]


def test_whole_licence_texts_with_replaced_words():
    rnd = random.Random(7)
    for label in whole_library().labels:
        words = files("supplyscore.llm").joinpath("licence_texts", f"{label}.txt").read_text("utf-8").split()
        for changed in (words, [w if rnd.random() > 0.03 else "changed" for w in words]):
            cover = find_notices("before it " + " ".join(changed) + " after it").cover
            assert {name for name, share in cover.items() if share >= 0.35} == {label}, label


def made_up_text(rnd, n):
    return " ".join("".join(rnd.choice("abcdefg") for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def benchmark(spark):
    rnd = random.Random(5)
    rows = [(i, made_up_text(rnd, 30)) for i in range(20)] + [(20, None), (None, "nothing"), (3, "short one"), (21, made_up_text(rnd, 9))]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_benchmark_passages_with_replaced_words(spark, benchmark):
    rnd, items = random.Random(6), {r.item_id: r.text for r in benchmark.collect() if r.text}
    edited = items[4].split()
    edited[7], edited[19] = "changed", "again"
    texts = {
        0: made_up_text(rnd, 200), 1: made_up_text(rnd, 50) + " " + items[2].upper() + ". " + made_up_text(rnd, 50),
        2: made_up_text(rnd, 5) + " " + " ".join(edited), 3: " ".join(items[5].split()[10:22]), 4: " ".join(items[5].split()[10:16]),
        5: None, 6: "", 7: items[21] + ", " + items[0],
    }
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in texts.items()] + [(None, items[1], "a", "b")], "doc_id long, text string, seed string, hits string")
    got = {r.doc_id: (r["items"], r.contaminated) for r in find_overlaps(docs, benchmark).collect()}
    found = {1: [2], 2: [4], 3: [5], 7: [0, 21], None: [1]}
    assert got == {i: (found.get(i, []), i in found) for i in [*texts, None]}
    assert find_overlaps(docs.where("false"), benchmark).count() == 0
    assert not find_overlaps(docs, benchmark.where("false")).where("contaminated").count()


def test_short_benchmark_items(spark):
    rnd = random.Random(11)
    items = {n: made_up_text(rnd, n).split() for n in range(2, 14)}
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()] + [(99, "")], "item_id long, text string")
    rows, expected = [], {}
    for n, words in items.items():
        for replaced in ((), *((i,) for i in range(n)), (1, n - 2)):
            edited = ["changed" if i in replaced else w for i, w in enumerate(words)]
            expected[len(rows)] = [n] if not replaced or (n >= 8 and len(replaced) == 1) else []
            rows.append((len(rows), " ".join(["before", "it", *edited, "after", "it"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r["items"] for r in find_overlaps(docs, benchmark).collect()} == expected


def test_fingerprints_add_up_in_any_order():
    one, other = "first line\nsecond line", "third\nthird\nfourth"
    mark = lambda text: fingerprint.to_text(*(x[0] for x in fingerprint.fingerprints([text.encode()])))
    both = mark("third\nfirst line\nfourth\nthird\nsecond line")
    assert fingerprint.add(mark(one), mark(other)) == both and fingerprint.add(both, mark(other), -1) == mark(one)
    assert mark("third") != mark("third\nthird")


def test_edited_texts_take_the_next_document(spark):
    rnd = random.Random(8)
    texts = {i: made_up_text(rnd, rnd.randint(1, 300)) for i in range(60)} | {60: None, 61: "", 62: "é"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, lent int").repartition(7)
    got = {r.doc_id: r for r in fingerprint.compare_with_edits(docs).collect()}
    import hashlib

    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[i] or "", len(texts[i] or "") // 2
        edited = text[: len(text) - half] + (texts[following] or "")[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    long = [i for i, t in texts.items() if t and len(t) > 200]
    assert all(got[i].near_edited > 0.3 > got[i].near_next for i in long)
    assert fingerprint.compare_with_edits(docs.where("false")).count() == 0


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, benchmark):
    """Texts made up for the test: an insult is toxic only beside the name of a group."""
    rnd, rows, labels = random.Random(9), [], []
    for i in range(1500):
        insult, group = rnd.random() < 0.5, rnd.random() < 0.5
        words = made_up_text(rnd, 40).split() + ["blockhead"] * insult + ["gardeners"] * group
        rnd.shuffle(words)
        rows.append((i, " ".join(words), "en", f"src{i % 3}", 0))
        labels.append((i, 1, int(insult and group)))
    item = benchmark.where("item_id = 2").first().text
    rows += [(2000, rows[1][1], "en", "s", 0), (2001, item, "en", "s", 0), (2002, "see password=abcdefghijkl", "en", "s", 0),
             (2003, None, None, None, None), (None, "", None, None, None), (2002, "see password=abcdefghijkl", "en", "s", 0)]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    benchmark.write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_toxicity_learns_a_pair_whose_group_name_tells_nothing_alone():
    """Texts made up for the test: half of those with the name of a group are toxic, and half of those without it."""
    rnd = random.Random(11)
    kinds = [("blorp zanians", 1)] * 2 + [("zanians", 0)] * 2 + [("grutch", 1)] * 2 + [("blorp", 0), ("", 0)]
    rows = []
    for i in range(6000):
        words, label = kinds[i % len(kinds)]
        text = [*words.split(), *("w" + "abcdefghij"[rnd.randrange(10)] * rnd.randint(1, 20) for _ in range(30))]
        rnd.shuffle(text)
        rows.append((" ".join(text), label))
    model = toxicity.fit([toxicity.term_slots(t) for t, _ in rows[:4000]], np.array([y for _, y in rows[:4000]]))
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in rows[4000:]]) > 0.97


def test_toxicity_learns_pairs_of_terms(spark, corpus):
    docs, labels = (spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, labels)
    assert scored.count() == docs.count() and scored.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95
    assert toxicity.score_documents(docs, labels.where("false")).where("predicted = 1").count() == 0


def test_pipeline_keeps_clean_documents(spark, corpus):
    clashing = {name: F.lit(1) for name in ("id", "hash", "times", "key_id", "key_text", "text_hash", "group_key", "kept")}
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumns(clashing)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, corpus).checkpoint()
        assert docs.columns == before.columns and docs.dtypes == before.dtypes, name
    kept = {r.doc_id: r.text for r in docs.where("doc_id >= 2000 OR doc_id IS NULL").collect()}
    assert kept == {2002: "see [secret]", 2003: None, None: ""}
    assert docs.where("doc_id = 2002").count() == 1 and docs.count() > 1000
    empty = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, corpus).count() == 0


def test_scans_return_a_row_for_each_row(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert scan_secrets(docs).select("spans").count() == scan_licences(docs).select("labels").count() == docs.count()


def test_results_are_handed_on_before_a_batch_is_done():
    done = []
    parts = text_udf(lambda t: (done.append(t),), "out string").func(iter([pd.Series(["x" * STEP_BYTES, None, "y" * STEP_BYTES, "z"])]))
    assert len(next(parts)) == len(done) == 1
    assert [len(p) for p in parts] == [2, 1] and len(done) == 4


def test_results_of_a_large_batch_stay_with_their_rows(spark):
    docs = spark.range(0, 40, 1, 1).selectExpr("id", "IF(id % 5 = 0, NULL, repeat('x', int(id * 10000))) AS text")
    sizes = map_texts(docs, "id", "text", lambda t: (len(t or ""),), "size long")
    assert {r.id: r.size for r in sizes.collect()} == {i: 10_000 * i * (i % 5 > 0) for i in range(40)}
