"""Repeated bytes, repeated passages and near duplicates against plain versions that compare everything."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplyscore.llm import repeated_bytes, repeated_words, shared_windows
from supplyscore.llm.components import connected_components
from supplyscore.llm.corpus import split_words
from supplyscore.llm.fingerprint import fingerprints
from supplyscore.llm.near_duplicates import group_near_duplicates
from supplyscore.llm.repeated_bytes import Suffixes, remove_repeated_bytes, sort_suffixes
from supplyscore.llm.repeated_words import remove_repeated_words

LAST = 2**63 - 1
SCHEMA = "doc_id long, text string, node string, runs string, place string"


def made_up_rows() -> list[tuple]:
    """Texts made up for the test: copies, edits, shared passages, repeats inside one text, nulls and equal rows."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 9))) for _ in range(400)]
    sentence = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passage, base = sentence(60), sentence(150)
    texts = [sentence(rnd.randint(1, 200)) for _ in range(30)]
    texts += [sentence(20) + " " + passage + "\n" + sentence(20) for _ in range(12)]
    for k in range(25):
        edited = base.split(" ")
        for _ in range(k // 2):
            edited[rnd.randrange(len(edited))] = rnd.choice(words).upper()
        texts.append(" ".join(edited))
    texts += ["ab" * 300, passage + " " + passage, "x" * 99, "x" * 100, "x" * 101, "one two", "ONE two", "", "   ", base, base]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, sentence(50)), (3, passage), (None, base), (None, None), (7, None), (40, texts[40])]
    rnd.shuffle(rows)
    return [(*r, "other", "columns", None) for r in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def kept_by_comparing_all(rows, width, split, inside):
    """(doc_id, symbols, removed) of each row, from a table of all windows."""
    key = lambda doc: LAST if doc is None else doc
    first: dict = {}
    for doc, text, *_ in rows:
        symbols = split(text or "")
        for i in range(len(symbols) - width + 1):
            w = symbols[i : i + width]
            first[w] = min(first.get(w, LAST), key(doc))
    out = []
    for doc, text, *_ in rows:
        symbols, seen = split(text or ""), set()
        gone = np.zeros(len(symbols), bool)
        for i in range(len(symbols) - width + 1):
            w = symbols[i : i + width]
            if first[w] < key(doc) or (inside and w in seen):
                gone[i : i + width] = True
            seen.add(w)
        out.append((key(doc), len(symbols), int(gone.sum()), [s for s, g in zip(symbols, gone) if not g]))
    return out


@pytest.mark.parametrize("many", [1000, 2])
def test_repeated_bytes(docs, rows, many, monkeypatch):
    monkeypatch.setattr(shared_windows, "MANY", many)  # 2: nearly all windows are dealt by their hash
    expected = kept_by_comparing_all(rows, repeated_bytes.LENGTH, str.encode, True)
    got = [(r.doc_id if r.doc_id is not None else LAST, r.n_bytes, sum(s.end - s.start for s in r.removed), list(r.kept))
           for r in remove_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_repeated_words(docs, rows):
    split = lambda t: tuple(re.findall(r"[^\x20\x09-\x0D]+", t))
    expected = kept_by_comparing_all(rows, repeated_words.LENGTH, split, False)
    got = [(r.doc_id if r.doc_id is not None else LAST, r.n_words, sum(s.end - s.start for s in r.removed), r.kept.split(" ") if r.kept else [])
           for r in remove_repeated_words(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_many_rows_without_doc_id(spark):
    """Texts made up for the test: each second one holds a passage of the only document with a doc_id."""
    rnd = random.Random(5)
    sentence = lambda n: " ".join(str(rnd.randrange(10**8)) for _ in range(n))
    passage = sentence(20)
    rows = [(1, passage)] + [(None, " ".join([sentence(i % 7 + 15), passage, sentence(20)] if i % 2 else [sentence(40)])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for run, width, split in (
        (remove_repeated_words, repeated_words.LENGTH, lambda t: tuple(t.split(" "))),
        (remove_repeated_bytes, repeated_bytes.LENGTH, str.encode),
    ):
        expected = [(n, gone) for _, n, gone, _ in kept_by_comparing_all(rows, width, split, width == repeated_bytes.LENGTH)]
        assert sorted((r[1], sum(s.end - s.start for s in r.removed)) for r in run(docs).collect()) == sorted(expected)


def test_suffix_order_is_byte_order():
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    data[500:900] = data[1500:1900]
    begin, group = np.arange(2900), np.repeat([0, 1], [700, 2200])
    order = sort_suffixes(Suffixes(data, begin, 100), group)
    text = data.tobytes()
    assert order.tolist() == sorted(range(2900), key=lambda i: (group[i], text[i : i + 100], i))


def test_near_duplicates(docs, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for (doc, *_), r in zip(rows, root):
        if doc is not None:
            least[r] = min(least.get(r, LAST), doc)
    expected = [(str(doc), len(s), str(least.get(r) if s else doc)) for (doc, *_), s, r in zip(rows, sets, root)]
    got = group_near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == sorted(expected)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (201, 200), (200, 201)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 160), 100), 201: 200}


@pytest.mark.parametrize("run", [remove_repeated_bytes, remove_repeated_words, group_near_duplicates])
def test_empty_table(docs, run):
    assert run(docs.where(F.lit(False))).count() == 0


def test_long_words_of_a_regular_pattern_differ():
    """Each letter of these two words is the other one's opposite, in the order that cancels in polynomial hashes."""
    bits = [i.bit_count() % 2 for i in range(2048)]
    one, other = bytes(97 + b for b in bits), bytes(98 - b for b in bits)
    assert len(set(split_words([one, other, one]).hashes.tolist())) == 2
    (a, b), _ = fingerprints([one, other])
    assert (a != b).all()
