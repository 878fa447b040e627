"""Find stretches of words that repeat with a fixed period, such as looping boilerplate, and collapse them.

A run with period q is a diagonal of matches: each word equals the one q places before. Every
word's earlier occurrences lengthen the match of their lag, and a lag whose match ends is a run if the
match was long enough. Most occurrences can be left out: at a lag of q the match must hold
q words or more, so for longer lags words are read in strides, of which one must lie wholly inside such
a match. Each doubling of the lag doubles the stride, which bounds the matches of a text
of n words by about 4 n for each doubling, whatever the text holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.corpus import as_bytes, steps

LENGTH = 12  # words that a run has at least
STRIDE = 3  # a match at any lag has 6 words or more, so it holds a whole stride wherever it starts
SCHEMA = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


class Runs(NamedTuple):
    """Runs by start, then period; `start` counts words over all texts of a batch."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def number(keys: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Give equal keys equal numbers, from 0; all places but `at`, and keys found once, get numbers of their own below 0."""
    names = -1 - np.arange(n)
    _, name, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = times[name] > 1
    names[at[again]] = name[again]
    return names


def join_names(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
    """Name the stretches made of one named by `left` and one, `offset` words on, named by `right`."""
    n = len(left)
    at = np.flatnonzero((left[: n - offset] >= 0) & (right[offset:] >= 0)) if offset < n else np.zeros(0, np.int64)
    return number(left[at] * np.int64(n) + right[at + offset], at, n)


def earlier_occurrences(names: np.ndarray, stride: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, place) of every stride and each of its earlier occurrences `low` to `high - 1` words before."""
    n = len(names)
    at = np.flatnonzero(names >= 0)
    key = names[at] * np.int64(n) + at
    order = np.argsort(key)
    key, at = key[order], at[order]
    place = at[at % stride == 0]
    own = names[place] * np.int64(n)
    first = np.searchsorted(key, own + np.maximum(place - high + 1, 0))
    found = np.maximum(np.searchsorted(key, own + place - low, "right") - first, 0)
    found[place < low] = 0
    total = np.cumsum(found)
    before = at[np.repeat(first - total + found, found) + np.arange(total[-1] if len(total) else 0)]
    place = np.repeat(place, found)
    return place - before, place


def ended_matches(lag: np.ndarray, place: np.ndarray, names: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """(lag, first, end) of the matches that strides at one lag form, with their ends moved to the exact words."""
    stride, n = names[-1][0], len(names[0][1])
    order = np.lexsort((place, lag))
    lag, place = lag[order], place[order]
    new = np.ones(len(lag), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + stride)
    lag, first, end = lag[new], place[new], place[np.roll(new, -1)] + stride
    for size, name in names[-2::-1]:
        for _ in range(2 if size == 1 else 1):
            left = first - size
            fits = left - lag >= 0
            first = np.where(fits & (name[np.where(fits, left, 0)] == name[np.where(fits, left - lag, 0)]), left, first)
            fits = end + size <= n
            end = np.where(fits & (name[np.where(fits, end, 0)] == name[np.where(fits, end - lag, 0)]), end + size, end)
    return lag, first, end


def find_runs(words: np.ndarray) -> Runs:
    """All runs among word numbers that are 0 or more for words found again in their text, else unique."""
    names, stride, low, found = [(1, words)], STRIDE, 1, []
    name = join_names(join_names(words, words, 1), words, 2)
    while (name >= 0).any():
        names.append((stride, name))
        high = 4 * stride
        lag, first, end = ended_matches(*earlier_occurrences(name, stride, low, high), names)
        long = end - first >= np.maximum(LENGTH - lag, lag)
        found.append(np.stack([first - lag, end - first + lag, lag])[:, long])
        name, stride, low = join_names(name, name, stride), 2 * stride, high
    start, length, period = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch of period q also has the periods 2 q, 3 q and so on.
    least = np.ones(len(start), bool)
    least[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[least], length[least], period[least]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def number_words(texts: list[list[bytes]]) -> np.ndarray:
    """One number for each word: equal words of one text share it, words of different texts never do."""
    numbers, out = count(), []
    for words in texts:
        known: defaultdict = defaultdict(numbers.__next__)
        out += map(known.__getitem__, words)
    found = np.array(out, np.int64)
    return number(found, np.arange(len(found)), len(found))


def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = as_bytes(batch["text"])
        for part in steps(texts):
            words = [t.split() for t in texts[part]]
            first = np.cumsum([0, *map(len, words)])
            runs = find_runs(number_words(words))
            gone = np.zeros(first[-1] + 1, np.int64)
            np.add.at(gone, runs.start + runs.period, 1)
            np.add.at(gone, runs.start + runs.length, -1)
            kept = np.cumsum(gone) == 0
            cut = np.searchsorted(runs.start, first)
            listed = pd.DataFrame(runs._asdict())
            spans, kept_texts = [], []
            for i, own in enumerate(words):
                a, b = cut[i], cut[i + 1]
                spans.append(listed[a:b].assign(start=listed["start"][a:b] - first[i]).to_dict("records") if b > a else [])
                own = [own[k] for k in np.flatnonzero(kept[first[i] : first[i + 1]])] if b > a else own
                kept_texts.append(b" ".join(own).decode())
            doc = batch["doc_id"].iloc[part].astype("Int64").array
            yield pd.DataFrame({"doc_id": doc, "n_words": np.diff(first), "runs": spans, "collapsed": kept_texts})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: n_words, its periodic runs and the text with only the first period of each run.

    Words are what white space (ASCII) separates, numbered from 0. A run is as long as its smallest period allows,
    spans two periods or more and at least 12 words; runs come by start, then period. Kept words are
    joined by single spaces. Null and empty texts have no words, no runs and an empty text. Every row
    is treated on its own, so repeated and missing doc_ids do no harm. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(collapse, SCHEMA)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text of each document.

    Of equally long runs the first counts, then that with the smallest period. Without runs, its columns are null.
    """
    found = collapse_runs(docs)
    rank = F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.array_min(rank)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        (-best["l"]).alias("length"),
        best["period"].alias("period"),
        F.floor(-1000 * best["l"] / best["period"]).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
