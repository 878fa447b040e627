"""Periodic runs, similarity hashes and hard negatives against plain versions that compare everything."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from supplyscore.llm.hard_negatives import mine_hard_negatives
from supplyscore.llm.periodic_runs import collapse_runs, find_runs, number_words, summarise_runs
from supplyscore.llm.simhash_groups import covering_masks, group_by_simhash, link_fingerprints


def plain_runs(words: list) -> list[tuple]:
    """(start, period, length) of every run, found lag by lag."""
    n, out = len(words), {}
    for lag in range(1, n // 2 + 1):
        i = lag
        while i < n:
            j = i
            while j < n and words[j] == words[j - lag]:
                j += 1
            if j - i + lag >= max(12, 2 * lag):
                out.setdefault((i - lag, j - i + lag), lag)
            i = j + 1
    return sorted((start, lag, length) for (start, length), lag in out.items())


def looping_text(rnd: random.Random) -> list[bytes]:
    """Words made up for the test, with stretches that repeat up to six times."""
    words = [rnd.randrange(rnd.choice([1, 2, 3, 5, 40])) for _ in range(rnd.randint(0, 150))]
    for _ in range(rnd.randint(0, 4)):
        at, size = rnd.randrange(len(words) + 1), rnd.randint(1, 40)
        words[at:at] = words[at : at + size] * rnd.randint(1, 5)
    if rnd.random() < 0.1:
        words = ([0] * rnd.randint(5, 30) + [1]) * rnd.randint(1, 6)
    return [b"%d" % w for w in words]


def test_runs_of_many_texts_at_once():
    rnd = random.Random(1)
    for _ in range(100):
        texts = [looping_text(rnd) for _ in range(rnd.randint(1, 12))]
        first = np.cumsum([0, *map(len, texts)])
        runs = find_runs(number_words(texts))
        expected = [(s + first[i], q, n) for i, t in enumerate(texts) for s, q, n in plain_runs(t)]
        assert list(zip(runs.start.tolist(), runs.period.tolist(), runs.length.tolist())) == expected


def test_long_text_of_one_word():
    runs = find_runs(number_words([[b"a"] * 300_000]))
    assert [tuple(map(int, r)) for r in zip(*runs)] == [(0, 300_000, 1)]


def test_collapsed_texts(spark):
    loop = "a b c " * 5
    rows = [(1, None, 0), (2, "", 0), (None, "x  y\n" + loop + "end", 0), (3, "é " * 11, 0), (3, "é " * 12, 0), (3, "é " * 12, 0), (4, " ", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert got == sorted([
        ("1", 0, [], ""), ("2", 0, [], ""), ("4", 0, [], ""), ("3", 11, [], " ".join("é" * 11)),
        ("3", 12, [(0, 12, 1)], "é"), ("3", 12, [(0, 12, 1)], "é"), ("None", 18, [(2, 15, 3)], "x y a b c end"),
    ])
    first = summarise_runs(docs).where("doc_id IS NULL").first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 2, 15, 3, 5000)
    assert summarise_runs(docs.where("false")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], radius: int = 3) -> list[int]:
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


def test_some_mask_leaves_out_any_three_bits():
    rnd = random.Random(2)
    for free in (2**64 - 1, 2**40 - 2**7, 0b1011):
        masks, places = covering_masks(free), [b for b in range(64) if free >> b & 1]
        for _ in range(2000):
            hidden = sum(1 << b for b in rnd.sample(places, 3))
            assert any(not m & hidden for m in masks)


def test_documents_with_close_fingerprints(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choice("abcdeÉ") for _ in range(rnd.randint(1, 9))) for _ in range(300)]
    base = [rnd.choice(words) for _ in range(400)]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 60))) for _ in range(60)]
    for k in range(60):
        edited = list(base)
        for _ in range(k // 4):
            edited[rnd.randrange(400)] = rnd.choice(words).upper()
        texts.append(" ".join(edited))
    rows = list(enumerate([*texts, None, "", " \n", "one", "ONE", "one two"])) + [(None, texts[-1]), (None, "alone here"), (5, texts[70])]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, node int, mask int, value int")
    prints = [plain_fingerprint(t) for _, t in rows]
    root, least = plain_components(prints), {}
    for (doc, _), r in zip(rows, root):
        least[r] = min((d for d in (least.get(r), doc) if d is not None), default=None)
    got = [(str(r.doc_id), r.fingerprint, str(r.component_id)) for r in group_by_simhash(docs).collect()]
    assert sorted(got) == sorted((str(doc), f"{p:016x}", str(least[r])) for (doc, _), p, r in zip(rows, prints, root))
    assert len(set(root)) < len(rows) - 10
    assert group_by_simhash(docs.where("false")).count() == 0


def test_crowded_buckets_lose_no_link(spark):
    rnd = np.random.default_rng(6)
    centres = rnd.integers(0, 2**64, 3, dtype=np.uint64)
    flips = np.uint64(1) << rnd.integers(0, 64, (700, 4), dtype=np.uint64)
    prints = np.unique(centres[rnd.integers(0, 3, 700)] ^ np.bitwise_xor.reduce(flips, axis=1))
    rows = [(int(p),) for p in prints.view(np.int64)]
    found = {(r.a % 2**64, r.b % 2**64) for r in link_fingerprints(spark.createDataFrame(rows, "node long")).collect()}
    place = {int(p): i for i, p in enumerate(prints)}
    root = list(range(len(prints)))
    for a, b in found:
        old, new = root[place[a]], root[place[b]]
        root = [new if r == old else r for r in root]
    expected = plain_components([int(p) for p in prints])
    assert len(set(zip(root, expected))) == len(set(root)) == len(set(expected))


def plain_negatives(rows: dict, anchors: list[int]) -> list[tuple]:
    out = []
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    for a in anchors:
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        for high, positive in [r for r in ranked if rows[r[1]][0] == rows[a][0]][:5]:
            close = [r for r in ranked if rows[r[1]][0] != rows[a][0] and -80 * high <= -100 * r[0] <= -100 * high][:5]
            out += [(a, positive, k + 1, b, -high, -s) for k, (s, b) in enumerate(close)]
    return out


@pytest.mark.parametrize("width", [1, 3, 40])
def test_hard_negatives(spark, width):
    rnd = np.random.default_rng(width)
    vectors = np.round(rnd.normal(size=(250, width)), 2)
    vectors[50:90] = vectors[50]  # ties
    labels = rnd.integers(0, 3, 250).tolist()
    labels[7], labels[8] = 8, 9  # alone with their label
    rows = [(i, v.tolist(), label, 0) for i, (v, label) in enumerate(zip(vectors, labels))]
    whole = {i: (label, np.floor(256 * np.array(v)).astype(int).tolist()) for i, v, label, _ in rows}
    bad = [None, [None] * width, [float("nan")] * width, [float("inf")] * width]
    rows += [(1000 + i, v, 1, 0) for i, v in enumerate(bad)] + [(2000, [1.0] * width, None, 0), (None, [1.0] * width, 1, 0), rows[3]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank int")
    got = mine_hard_negatives(table, F.col("vec_id") % 6 == 1)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(whole, [i for i in whole if i % 6 == 1]))
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
