"""Reading the corpus tables, and hashing the words of many texts at once.

`split_words` hashes every word of a batch of texts with a handful of array
operations: a word's hash is a difference of prefix sums of a polynomial over its
bytes, so the cost is per byte and no Python object is made per word. Such hashes are equal for some
long words that differ in a certain pattern, so long words are hashed one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
STEP_BYTES = 1 << 20
LONG_WORD = 32  # bytes


def corpus_table(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One table of the corpus folder, read lazily."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """A fixed random odd 64-bit code for each byte value."""
    return np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next batch, in steps of doubled length."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(1 << max(20, (n - 1).bit_length()), base % 2**64, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of a byte array; entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes()[data] * powers(BASE, len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end], equal for equal bytes wherever they stand."""
    return (prefix[end] - prefix[start]) * powers(inverse(BASE), len(prefix))[start]


class Words(NamedTuple):
    """Words of several texts: hash, byte span in `data`, and each text's first word (one entry more)."""

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def byte_table(separators: bytes) -> np.ndarray:
    """True for the bytes that belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


SPACES = b" \t\n\v\f\r"


def split_words(texts: list[bytes], table: np.ndarray | None = None) -> Words:
    """Hash the words of texts; words are runs of bytes that `table` marks (default: no white space)."""
    table = byte_table(SPACES) if table is None else table
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = table[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    hashes = mix(range_hashes(prefix_hashes(data), start, end))
    for i in np.flatnonzero(end - start > LONG_WORD).tolist():  # few
        hashes[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]])
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    return Words(data, hashes, start, end, np.searchsorted(start, offsets))


def steps(texts: list[bytes] | list[str], size: int = STEP_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of about `size` bytes, so that working arrays stay small."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text) + 1
        if total >= size:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def as_bytes(texts) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t.encode() if t else b"" for t in texts]


def one_by_one(function: Callable[[pd.DataFrame | pd.Series], Iterator[pd.DataFrame]]) -> Callable[[Iterator], Iterator]:
    """Apply a function to each batch, and let go of its texts before the next batch is read."""
    return lambda batches: chain.from_iterable(map(function, batches))


def text_udf(function: Callable[[str | None], tuple], schema: str) -> Callable[[str | Column], Column]:
    """A column function: `function` of each text, as a struct of `schema`.

    Results are handed on after every STEP_BYTES of text or so, as those of a whole batch can be larger than its texts.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def apply(texts: pd.Series) -> Iterator[pd.DataFrame]:
        for part in steps([t or "" for t in texts]):
            yield pd.DataFrame([function(t) for t in texts.iloc[part]], columns=names, dtype=object)

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return one_by_one(apply)(batches)

    return run


def map_texts(docs: DataFrame, key: str, text: str, function: Callable[[str | None], tuple], schema: str) -> DataFrame:
    """One row per input row: its key and `function` of its text, as the columns of `schema`."""
    return docs.select(F.col(key), text_udf(function, schema)(text).alias("out")).select(key, "out.*")
