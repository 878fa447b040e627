"""Group documents whose 64-bit similarity hashes differ in few bits.

Candidates come from masks that cover the distance: of all masks of one table at least one hides every
differing bit of a pair within it, so the pair shares the masked value for certain. Masks of half the
bits leave large buckets where very many fingerprints lie close together. Such a bucket is covered again by
masks over the bits that its own mask hid; as these halve each time, the third pass leaves at most 256
fingerprints a bucket. So work grows with the number of fingerprints, and no pair is given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.components import connected_components
from supplyscore.llm.corpus import as_bytes, steps
from supplyscore.sources.storage import reliable_checkpoint

WORDS = 3
SEED = 42
BITS = 64
RADIUS = 3
VOTES = 8 * 2**13  # bytes of hashes whose bits are counted at once
BUCKET = 256  # fingerprints that are compared with each other; three passes of masks leave no more


def shingle_hashes(text: bytes) -> bytes:
    """XXH64 of every shingle of a text, repeats included, 8 bytes each; ASCII capitals are made small."""
    words = text.lower().split()
    shingles = zip(*(words[k:] for k in range(WORDS))) if len(words) >= WORDS else [words] if words else []
    return b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))


def majority_bits(hashes: list[bytes]) -> np.ndarray:
    """For each text's hashes the bits that more than half of them have; 0 for a text without hashes."""
    sizes = np.array([len(h) // 8 for h in hashes])
    out = np.zeros(len(hashes), np.int64)
    for k in np.flatnonzero(sizes):
        votes = np.zeros(BITS, np.int64)
        for step in range(0, len(hashes[k]), VOTES):
            bits = np.unpackbits(np.frombuffer(hashes[k][step : step + VOTES], np.uint8))
            votes += bits.reshape(-1, BITS).sum(0, dtype=np.int32)
        out[k] = np.packbits(2 * votes > sizes[k]).view(">i8")[0]
    return out


def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = as_bytes(batch["text"])
        for part in steps(texts):
            prints = majority_bits([shingle_hashes(t) for t in texts[part]])
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].astype("Int64").array, "node": prints})


def covering_masks(free: int, radius: int = RADIUS) -> list[int]:
    """Masks over the bits of `free`, one of which leaves out any `radius` of these bits.

    Every bit has a vector of radius + 1 bits, and every vector but zero makes the mask of those bits whose vector
    has an odd product with it. Some such vector is orthogonal to the vectors of any `radius` bits.
    """
    places = [k for k in range(BITS) if free >> k & 1]
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << p for k, p in enumerate(places) if (vectors[k % len(vectors)] & v).bit_count() % 2) for v in vectors]


def signed(bits: int) -> int:
    return bits - 2**BITS if bits >> (BITS - 1) else bits


def within_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (a, b) that join all fingerprints of a bucket (mask, value) within the radius; buckets come one after the other."""
    held = pd.DataFrame({"mask": [], "value": [], "node": []}, dtype="int64")
    for batch in batches:
        rows = pd.concat([held, batch])
        keys = rows[["mask", "value"]].to_numpy()
        whole = np.flatnonzero((keys != keys[-1]).any(1))
        cut = whole[-1] + 1 if len(whole) else 0
        yield links(rows[:cut])
        held = rows[cut:]
    yield links(held)


def links(rows: pd.DataFrame) -> pd.DataFrame:
    """One link from each fingerprint to the first one that its bucket connects it with."""
    mask, value, node = rows[["mask", "value", "node"]].to_numpy().T
    near, step = [np.zeros((2, 0), np.int64)], 1
    at = np.arange(len(node))
    while len(at := at[at < len(node) - step]):
        at = at[(mask[at] == mask[at + step]) & (value[at] == value[at + step])]
        close = at[np.bitwise_count((node[at] ^ node[at + step]).view(np.uint64)) <= RADIUS]
        near.append(np.stack([close, close + step]))
        step += 1
    a, b = np.concatenate(near, 1)
    root, before = np.arange(len(node)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
    linked = root != np.arange(len(node))
    return pd.DataFrame({"a": node[linked], "b": node[root[linked]]})


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (node) with those within the radius."""
    spark = prints.sparkSession
    rows, parents, found = prints.select(F.lit(0).cast("long").alias("parent"), "node"), [0], None
    while parents:
        # At most 15, 225 or 3375 masks.
        masks = {(p, p | m) for p in parents for m in covering_masks(~p & (2**BITS - 1))}
        table = spark.createDataFrame([(signed(p), signed(m)) for p, m in sorted(masks)], "parent long, mask long")
        keyed = rows.join(F.broadcast(table), "parent").select("mask", F.col("node").bitwiseAND(F.col("mask")).alias("value"), "node")
        sizes = keyed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = keyed.join(sizes, ["mask", "value"])
        buckets = sized.where(F.col("size") <= BUCKET).select("mask", "value", "node").repartition("mask", "value")
        new = reliable_checkpoint(buckets.sortWithinPartitions("mask", "value").mapInPandas(within_buckets, "a long, b long"))
        found = new if found is None else found.union(new)
        rows = reliable_checkpoint(sized.where(F.col("size") > BUCKET).select(F.col("mask").alias("parent"), "node").distinct())
        parents = [r.parent % 2**BITS for r in rows.select("parent").distinct().collect()]  # masks, not data
    return found


def group_by_simhash(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that links lead to.

    A fingerprint has the bits that most three-word shingles have in their hash. Texts of fewer words are one shingle; without
    words, null texts included, the fingerprint is zero and linked like any other. Repeated rows are one group.
    Rows without doc_id take part; a group of such rows alone has no component_id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = reliable_checkpoint(docs.mapInPandas(sign, "doc_id long, node long"))
    least = prints.groupBy("node").agg(F.min("doc_id").alias("least"))
    found = connected_components(link_fingerprints(least.select("node")))
    rooted = least.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least")
    component = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    rooted = rooted.join(component, "root").select("node", "component_id")
    return prints.join(rooted, "node").select(
        "doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id"
    )
