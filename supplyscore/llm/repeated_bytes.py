"""Remove byte strings that also stand earlier in the corpus, by a sort of suffixes.

Suffixes are compared through hashes of all prefixes of the text: a binary search
over lengths finds how far two suffixes agree, and the next byte decides, so a comparison
takes logarithmic time. A merge sort with this comparison brings equal strings
side by side, where their bytes are compared once more in full, since hashes may collide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from supplyscore.llm.corpus import prefix_hashes, range_hashes
from supplyscore.llm.shared_windows import Windows, breaks, earlier_equal, without_repeats

LENGTH = 100
ANCHOR = 40


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([*map(len, texts)])]).astype(np.int64)


def byte_hasher(data: np.ndarray):
    prefix = prefix_hashes(data)
    return lambda start, end: range_hashes(prefix, start, end)


class Suffixes:
    """Strings of `length` bytes that start at `begin` in `data`, to be compared by number."""

    def __init__(self, data: np.ndarray, begin: np.ndarray, length: int):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data, self.begin, self.length = padded, begin, length
        self.prefix = prefix_hashes(data)
        self.whole = range_hashes(self.prefix, begin, begin + length)
        self.words = np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))  # eight bytes from each place on
        self.head = self.words[begin].byteswap()

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes x and y have in common, below `length`."""
        a, b = self.begin[x], self.begin[y]
        agree, step = np.zeros(len(x), np.int64), 1 << (self.length - 1).bit_length() - 1
        while step:
            tried = np.minimum(agree + step, self.length)
            same = range_hashes(self.prefix, a, a + tried) == range_hashes(self.prefix, b, b + tried)
            agree = np.where(same, tried, agree)
            step //= 2
        return agree

    def before(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether suffix x sorts before y; equal strings sort by number."""
        head_x, head_y = self.head[x], self.head[y]
        out = head_x < head_y
        tied = head_x == head_y
        equal = tied & (self.whole[x] == self.whole[y])
        out[equal] = x[equal] < y[equal]
        rest = np.flatnonzero(tied & ~equal)
        if len(rest):
            x, y = x[rest], y[rest]
            at = np.minimum(self.common(x, y), self.length - 1)
            out[rest] = self.data[self.begin[x] + at] < self.data[self.begin[y] + at]
        return out

    def same(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether the bytes are equal, after a look at the hashes."""
        out = self.whole[x] == self.whole[y]
        for k in [*range(0, self.length - 8, 8), self.length - 8]:
            out &= self.words[self.begin[x] + k] == self.words[self.begin[y] + k]
        return out


def sort_suffixes(suffixes: Suffixes, group: np.ndarray) -> np.ndarray:
    """Numbers of the suffixes in order within each group; groups are contiguous.

    A merge sort of all groups at once: every suffix finds by binary search how many of the
    neighbouring run sort before it, which is its place in the merged run.
    """
    n = len(group)
    order, new = np.arange(n), breaks(group)
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    start, size = np.repeat(first, size), np.repeat(size, size)
    width = 1
    while len(at := np.flatnonzero(size > width)):
        inside = at - start[at]
        run = inside // width
        low = start[at] + (run ^ 1) * width
        end = start[at] + size[at]
        high = np.minimum(low + width, end)
        base = np.minimum(low, end)
        low = base.copy()
        mine = order[at]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = suffixes.before(order[middle], mine[open_])
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        merged = order.copy()
        merged[start[at] + (run & ~1) * width + inside - run * width + low - base] = mine
        order, width = merged, 2 * width
    return order


def repeated_suffixes(data, begin, group, doc, places, length: int = LENGTH) -> np.ndarray:
    """Which strings have an earlier equal in their group."""
    suffixes = Suffixes(data, begin, length)
    order = sort_suffixes(suffixes, group)
    new = breaks(group[order])
    new[1:] |= ~suffixes.same(order[1:], order[:-1])
    found = np.zeros(len(order), bool)
    found[order] = earlier_equal(np.cumsum(new), doc[order], places[order], True)
    return found


def cut_bytes(text: bytes, spans: np.ndarray) -> tuple:
    edges = [0, *spans.ravel().tolist(), len(text)]
    kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
    return len(text), [{"start": a, "end": b} for a, b in spans.tolist()], kept


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per document: n_bytes, removed (spans in bytes) and kept (the other bytes, joined).

    Removed is every byte covered by a string of 100 bytes that also starts earlier: in a document with a
    smaller doc_id, or further ahead in the same one. Strings are judged on the input.
    Documents without doc_id come last; rows that share a doc_id do not count as earlier than
    each other, and equal rows get equal results. Null texts count as empty. Other columns are ignored.
    """
    how = Windows(LENGTH, ANCHOR, True, byte_symbols, byte_hasher, repeated_suffixes)
    schema = "n_bytes long, removed array<struct<start:long;end:long>>, kept binary"
    return without_repeats(docs, how, np.dtype(np.uint8), cut_bytes, schema.replace(";", ","))
