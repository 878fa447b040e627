"""Group documents whose sets of five-word shingles are nearly equal.

Each set gets a sketch of 128 numbers by hashed bins: in every round all shingles are
thrown into bins and each bin keeps its smallest value; rounds go on until all bins are
filled, first at random, then bin by bin. Sketches are cut into bands, and sets that
agree in a band are candidates, whose similarity is then computed on the full sets.

Within a band's bucket every set is first compared with one leader, the set that most
others resemble. Only where that leaves a bucket in several components are the rest
compared with each other, in blocks, and only across components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.components import connected_components
from supplyscore.llm.corpus import BASE, as_bytes, mix, one_by_one, split_words, steps
from supplyscore.sources.storage import reliable_checkpoint

WORDS = 5
PERCENT = 75
BINS = 128
BAND = 4  # a pair at the limit is missed with a chance of (1 - 0.75**4)**32, 5 in a million
BLOCK = 512  # sets that meet as many others at once
EMPTY = np.uint64(2**64 - 1)
STEP_BYTES = 1 << 18  # bytes of text whose shingles are held at once


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes; ASCII capitals are made small.

    A text of fewer than five words is one shingle, a text without words has none.
    """
    words = split_words([t.lower() for t in texts])
    h, factor = words.hashes, np.uint64(0xD1342543DE82EF95)
    full = np.zeros(max(0, len(h) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        full = full * factor + h[k : k + len(full)]
    full = mix(full)
    for a, b in zip(words.first, words.first[1:]):
        if b - a >= WORDS:
            yield np.unique(full[a : b - WORDS + 1])
        elif b > a:
            one = np.array([b - a], np.uint64)
            for k in range(a, b):
                one = one * factor ^ h[k : k + 1]
            yield mix(one)
        else:
            yield h[:0]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """BINS numbers for each non-empty set; two sets agree in about the share of their similarity."""
    out = np.full((len(sets), BINS), EMPTY)
    flat, items = out.reshape(-1), np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * BINS):
        if not len(items):
            break
        h = mix(items + np.uint64((turn + 1) * BASE % 2**64))
        bins = (h & np.uint64(BINS - 1)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(flat, owner * BINS + bins, h >> np.uint64(8) | np.uint64(turn) << np.uint64(56))
        open_ = (out == EMPTY).any(1)[owner]
        items, owner = items[open_], owner[open_]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of each sketch."""
    key = np.tile(np.arange(BINS // BAND, dtype=np.uint64), (len(sketch), 1))
    for k in range(BAND):
        key = mix(key ^ sketch[:, k::BAND])
    return key


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash, equal for equal sets."""
    total = np.sum(mix(shingles), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def sign(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    texts = as_bytes(batch["text"])
    for part in steps(texts, STEP_BYTES):
        sets = list(shingle_sets(texts[part]))
        filled = [s for s in sets if len(s)]
        bands = iter(band_keys(sketches(filled)).view(np.int64))
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"].iloc[part].astype("Int64").array,
                "text_hash": batch["text_hash"].iloc[part].array,
                "n_shingles": [len(s) for s in sets],
                "node": pd.array([set_key(s) if len(s) else None for s in sets], "Int64"),
                "bands": [next(bands) if len(s) else None for s in sets],
            }
        )


def read_sets(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    texts = as_bytes(batch["text"])
    for part in steps(texts, STEP_BYTES):
        sets = [s.tobytes() for s in shingle_sets(texts[part])]
        yield pd.DataFrame({"node": batch["node"].iloc[part].array, "shingles": sets})


Row = tuple[int, int, bytes]  # node, root, shingles


def links_between(asking: list[Row], others: list[Row]) -> list[tuple[int, int]]:
    """Similar sets of two lists, one link for each asking row and root of the others.

    The others are indexed by shingle, so a row only meets the sets it shares some with.
    """
    sets = [np.frombuffer(s, np.uint64) for _, _, s in others]
    sizes = np.array([len(s) for s in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    nodes, roots = np.array([r[:2] for r in others]).T
    found = []
    for node, root, shingles in asking:
        own = np.frombuffer(shingles, np.uint64)
        begin, end = np.searchsorted(items, own, "left"), np.searchsorted(items, own, "right")
        n = end - begin
        at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        similar = (100 * common >= PERCENT * (sizes + len(own) - common)) & (roots != root)
        rows = np.flatnonzero(similar)
        found += [(node, int(nodes[r])) for r in rows[np.unique(roots[rows], return_index=True)[1]]]
    return found


def compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each run of rows of one block (group, own, other, asks, node, root, shingles)."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for _, block in groupby(rows, key=itemgetter(0, 1, 2)):
        sides: tuple[list[Row], list[Row]] = ([], [])
        for row in block:
            sides[row[3]].append(row[4:])
        if all(sides) and (found := links_between(sides[True], sides[False])):
            yield pd.DataFrame(found, columns=["a", "b"])


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) found among `pairs` (group, node, root, asks), whose rows are spread over blocks.

    A group's rows of either kind are dealt into parts of about BLOCK rows, and each part of
    one kind meets each part of the other, so no task holds a whole large group.
    """
    counts = pairs.groupBy("group").agg(
        F.ceil(F.count_if("asks") / BLOCK).alias("ask_parts"), F.ceil(F.count_if(~F.col("asks")) / BLOCK).alias("other_parts")
    )
    placed = pairs.join(counts.where("ask_parts > 0 AND other_parts > 0"), "group")
    part = F.pmod(F.xxhash64("node"), F.when(F.col("asks"), F.col("ask_parts")).otherwise(F.col("other_parts")))
    meets = F.when(F.col("asks"), F.col("other_parts")).otherwise(F.col("ask_parts"))
    placed = placed.withColumn("part", part).withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
    block = [F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)).alias(c) for a, b, c in (("part", "met", "own"), ("met", "part", "other"))]
    return (
        placed.select("group", *block, "asks", "node", "root")
        .join(sets, "node")
        .select("group", "own", "other", "asks", "node", "root", "shingles")
        .repartition("group", "own", "other")
        .sortWithinPartitions("group", "own", "other")
        .mapInPandas(compare_blocks, "a long, b long")
        .distinct()
    )


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: n_shingles, component_id, kept, group_key and text_hash.

    `component_id` is the smallest doc_id that links lead to; `kept` marks the document
    that has it. Rows of one group share `group_key`, which is null for texts without words; these
    are linked with nothing and kept. Equal rows are one group. Rows without doc_id take part;
    a group of such rows alone has no component_id, and all of it is marked kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    signed = reliable_checkpoint(
        docs.mapInPandas(one_by_one(sign), "doc_id long, text_hash long, n_shingles long, node long, bands array<long>")
    )
    banded = signed.where("node IS NOT NULL").select(F.explode("bands").alias("group"), "node")
    shared = banded.groupBy("group").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    members = reliable_checkpoint(banded.join(shared.select("group"), "group").distinct())

    # Texts are read again for the candidates only, once for each distinct set.
    place = F.min(F.struct("doc_id", "text_hash"))
    chosen = signed.join(members.select("node").distinct(), "node").groupBy("node").agg(place.alias("at"))
    same = docs["doc_id"].eqNullSafe(chosen["at.doc_id"]) & (docs["text_hash"] == chosen["at.text_hash"])
    sets = reliable_checkpoint(docs.join(chosen, same).select("node", "text").mapInPandas(one_by_one(read_sets), "node long, shingles binary"))

    # The set in the fullest buckets resembles most others; it leads each bucket it is in.
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    weights = members.join(sizes, "group").groupBy("node").agg(F.sum("size").alias("weight"))
    leader = F.max(F.struct("weight", "node"))["node"].alias("leader")
    leaders = members.join(weights, "node").groupBy("group").agg(leader)
    follows = members.join(leaders, "group").select(F.col("leader").alias("group"), "node").distinct()
    asks = F.col("node") != F.col("group")
    links = compare(follows.select("group", "node", F.col("node").alias("root"), asks.alias("asks")), sets)
    found = connected_components(links)

    # Buckets that still hold several components: all but the largest ask all others.
    rooted = members.join(found, "node", "left").select("group", "node", F.coalesce("root", "node").alias("root"))
    parts = rooted.groupBy("group", "root").agg(F.count(F.lit(1)).alias("size")).groupBy("group")
    parts = parts.agg(F.count(F.lit(1)).alias("roots"), F.max(F.struct("size", "root"))["root"].alias("main"))
    rooted = rooted.join(parts.where("roots > 1"), "group")
    columns = ["group", "node", "root"]
    rest = rooted.select(*columns, F.lit(False).alias("asks")).union(
        rooted.where("root != main").select(*columns, F.lit(True).alias("asks"))
    )
    known = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    found = connected_components(known.union(compare(rest, sets)))

    grouped = signed.join(found, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "node").alias("group_key")
    )
    least = grouped.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return grouped.join(least, "group_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        "group_key",
        "text_hash",
    )
