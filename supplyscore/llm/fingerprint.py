"""Fingerprints of documents that can be updated and compared without the text.

A document is the multiset of its paragraphs. Each paragraph is hashed to a wide
vector, and the fingerprint is the sum of these vectors modulo powers of two, so it
does not depend on the order of paragraphs, and a paragraph is inserted or deleted by
adding or subtracting its vector. The vector has two parts: a digest of the whole
paragraph (modulo 2**32), which tells whether documents are equal, and a signed count of its
short byte strings (modulo 2**16), whose angle tells how much two documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.corpus import as_bytes, mix, prefix_hashes, range_hashes, steps

DIGEST = 8  # 32-bit numbers
TRACE = 256  # 16-bit numbers
GRAM = 16  # bytes


def fingerprint_step(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    prefix = prefix_hashes(data)
    ends = np.flatnonzero(data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    offsets = np.cumsum([len(t) + 1 for t in texts])
    text_of = np.searchsorted(offsets, ends, side="left")
    text_of = np.minimum(text_of, len(texts) - 1)
    filled = ends > starts
    starts, ends, text_of = starts[filled], ends[filled], text_of[filled]

    digest = np.zeros((len(texts), DIGEST), np.uint32)
    hashed = (hashlib.blake2b(data[a:b], digest_size=4 * DIGEST).digest() for a, b in zip(starts.tolist(), ends.tolist()))
    wide = np.frombuffer(b"".join(hashed), "<u4").reshape(-1, DIGEST)
    np.add.at(digest, text_of, wide)

    sizes = ends - starts
    first = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64), sizes)
    at = first + np.arange(len(first))
    # The string that ends at each byte; near the start of a paragraph it is shorter.
    grams = mix(range_hashes(prefix, np.maximum(at + 1 - GRAM, np.repeat(starts, sizes)), at + 1))
    slot = np.repeat(text_of, sizes) * TRACE + (grams >> np.uint64(56)).astype(np.int64)
    sign = (grams & np.uint64(1)).astype(np.float64) * 2 - 1
    counts = np.bincount(slot, weights=sign, minlength=len(texts) * TRACE)
    return digest, counts.astype(np.int64).astype(np.uint16).reshape(-1, TRACE)


def fingerprints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Digests and traces of UTF-8 texts, one row each. Texts without paragraphs have zeros."""
    parts = [fingerprint_step(texts[s]) for s in steps(texts)]
    if not parts:
        return np.zeros((0, DIGEST), np.uint32), np.zeros((0, TRACE), np.uint16)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def to_text(digest: np.ndarray, trace: np.ndarray) -> str:
    return digest.astype("<u4").tobytes().hex() + trace.astype("<u2").tobytes().hex()


def from_text(value: str) -> tuple[np.ndarray, np.ndarray]:
    raw = bytes.fromhex(value)
    return np.frombuffer(raw[: 4 * DIGEST], "<u4"), np.frombuffer(raw[4 * DIGEST :], "<u2")


def add(one: str, other: str, times: int = 1) -> str:
    """The fingerprint of both texts' paragraphs together; times=-1 takes the other's away."""
    (a, b), (c, d) = from_text(one), from_text(other)
    return to_text(a + c * np.uint32(times % 2**32), b + d * np.uint16(times % 2**16))


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """From 0 (nothing in common) to 1, for each pair of rows of two arrays of traces."""
    a, b = one.view(np.int16).astype(np.float64), other.view(np.int16).astype(np.float64)
    norm = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    cosine = (a * b).sum(1) / np.where(norm > 0, norm, 1)
    return np.where((one == other).all(1), 1.0, np.clip(cosine, 0, 1))


def half_replaced(text: str, other: str) -> str:
    """The text with its last half replaced by as much of the beginning of the other text."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def compare_rows(ids: list, texts: list[str], following: list[str]) -> pd.DataFrame:
    edited = [half_replaced(a, b) for a, b in zip(texts, following)]
    digest, trace = fingerprints(as_bytes(texts))
    edited_digest, edited_trace = fingerprints(as_bytes(edited))
    _, next_trace = fingerprints(as_bytes(following[-1:]))
    next_trace = np.concatenate([trace[1:], next_trace])
    return pd.DataFrame(
        {
            "doc_id": pd.array(ids, "Int64"),
            "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": list(map(to_text, digest, trace)),
            "edited_fingerprint": list(map(to_text, edited_digest, edited_trace)),
            "near_edited": likeness(trace, edited_trace),
            "near_next": likeness(trace, next_trace),
        }
    )


def compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the next; rows marked `lent` only serve the row before them."""
    held: tuple | None = None
    for batch in batches:
        rows = list(zip(batch["doc_id"], batch["text"].fillna(""), batch["lent"]))
        rows = [held, *rows] if held else rows
        held = rows[-1]
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[2]]
        for at in range(0, len(pairs), 2000):
            part = pairs[at : at + 2000]
            # The next row's trace is taken from the row after; that needs unbroken runs.
            cut = [0, *(i for i in range(1, len(part)) if part[i][0] is not part[i - 1][1]), len(part)]
            for a, b in zip(cut, cut[1:]):
                run = part[a:b]
                ids = [None if pd.isna(x[0][0]) else int(x[0][0]) for x in run]
                yield compare_rows(ids, [x[0][1] for x in run], [x[1][1] for x in run])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of a half-replaced edit of each, and how alike they are.

    The edit takes its new half from the next document in descending doc_id (after the
    last: from the first). Rows are spread over ranges of doc_id; each range is lent the
    first row of the next one, so that no row misses its neighbour. Rows without doc_id
    come last, rows with equal doc_id in the order of their texts. Null texts count as
    empty; two texts without any paragraph are alike (1), one alone has nothing in common (0).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = docs.where("doc_id IS NOT NULL").select("doc_id")
    cuts = sorted(set(known.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    splits = [-float("inf"), *cuts, float("inf")]
    if len(splits) > 2:
        ranges = Bucketizer(splits=splits, inputCol="at", outputCol="bucket", handleInvalid="keep")
        placed = ranges.transform(docs.withColumn("at", F.col("doc_id").cast("double"))).drop("at")
    else:
        placed = docs.withColumn("bucket", F.lit(0.0))
    # Descending ids: the range with the largest ids comes first, rows without id last.
    bucket = F.when(F.col("doc_id").isNull(), len(splits)).otherwise(-F.col("bucket")).cast("int")
    placed = placed.withColumn("bucket", bucket).withColumn("lent", F.lit(False))

    # One row for each range, so their number is that of the partitions.
    tops = {r["bucket"]: r["top"] for r in placed.groupBy("bucket").agg(F.max("doc_id").alias("top")).collect()}
    if not tops:
        return spark.createDataFrame([], RESULT)
    order = sorted(tops)
    before = {b: order[i - 1] for i, b in enumerate(order)}
    firsts = (
        placed.where(F.col("doc_id").isin([t for t in tops.values() if t is not None]) | F.col("doc_id").isNull())
        .groupBy("bucket")
        .agg(F.min(F.struct(-F.col("doc_id"), "text")).alias("first"))
    )
    moved = spark.createDataFrame(list(before.items()), "bucket int, lent_to int")
    lent = firsts.join(F.broadcast(moved), "bucket").select(
        F.lit(None).cast("long").alias("doc_id"), F.col("first.text").alias("text"), F.col("lent_to").alias("bucket"), F.lit(True).alias("lent")
    )
    return (
        placed.select("doc_id", "text", "bucket", "lent")
        .union(lent)
        .repartitionByRange(n, "bucket")
        .sortWithinPartitions("bucket", "lent", F.desc_nulls_last("doc_id"), "text")
        .mapInPandas(compare_sorted, RESULT)
    )


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
