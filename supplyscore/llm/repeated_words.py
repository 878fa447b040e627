"""Remove passages of words that also stand in earlier documents, by doubling their length.

Short runs of words that stand in one document only cannot be part of a longer shared
passage. So only those repeated at one length are extended to twice that length, and
so on up to the asked length, or until none is left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from supplyscore.llm.corpus import mix, split_words
from supplyscore.llm.shared_windows import Windows, earlier_equal, without_repeats

LENGTH = 13
ANCHOR = 4
FACTOR = np.uint64(0xD1342543DE82EF95)


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes, words.first


def word_hasher(symbols: np.ndarray):
    """Hashes of stretches of words, joined from stretches whose length is a power of two."""
    levels = [symbols]

    def run(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        # Two stretches of the largest power of two, from either end, cover the whole.
        length = end - start
        out = np.zeros(len(start), np.uint64)
        for n in np.unique(length):
            level = int(n).bit_length() - 1
            while len(levels) <= level:
                half, last = 1 << len(levels) - 1, levels[-1]
                levels.append(mix(last[:-half] * FACTOR + last[half:]) if len(last) > half else last[:0])
            at = np.flatnonzero(length == n)
            left, right = levels[level][start[at]], levels[level][end[at] - (1 << level)]
            out[at] = mix(left * FACTOR + right + np.uint64(n))
        return out

    return run


def repeated_passages(symbols, begin, group, doc, places, length: int = LENGTH) -> np.ndarray:
    """Which windows of words stand in an earlier document of their group."""
    hashes = word_hasher(symbols)
    left, reach = np.arange(len(begin)), ANCHOR
    while True:
        reach = min(reach, length)
        names = hashes(begin[left], begin[left] + reach) ^ mix(group[left].astype(np.uint64))
        order = np.lexsort((places[left], doc[left], names))
        left, names = left[order], names[order]
        if reach == length:
            break
        # A name that one document alone has is given up at this length.
        later = earlier_equal(names, doc[left], places[left], False)
        _, number = np.unique(names, return_inverse=True)
        left = left[np.bincount(number, weights=later)[number] > 0]
        reach *= 2
    found = np.zeros(len(begin), bool)
    found[left] = earlier_equal(names, doc[left], places[left], False) if len(left) else False
    return found


def cut_words(text: bytes, spans: np.ndarray) -> tuple:
    words = text.split()
    edges = [0, *spans.ravel().tolist(), len(words)]
    kept = b" ".join([w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]])
    return len(words), [{"start": a, "end": b} for a, b in spans.tolist()], kept.decode()


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """One row per document: n_words, removed (spans in words) and kept (the other words, joined by spaces).

    Removed is every word covered by 13 words in a row that also stand in a document with
    a smaller doc_id. Passages are judged on the input, and words are parted by ASCII white space.
    Documents without doc_id come last; equal rows get equal results. Null texts have no words.
    Other columns are ignored.
    """
    how = Windows(LENGTH, ANCHOR, False, word_symbols, word_hasher, repeated_passages)
    schema = "n_words long, removed array<struct<start:long;end:long>>, kept string"
    return without_repeats(docs, how, np.dtype(np.uint64), cut_words, schema.replace(";", ","))
