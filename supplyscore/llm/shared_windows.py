"""Find the windows of a text that also stand earlier in the corpus.

A text is a row of symbols (bytes or words) and a window is `width` symbols in a row. Windows
are not shuffled one by one: each belongs to the `anchor` string inside it whose hash
is smallest, and neighbours with one anchor travel as a run. Equal runs are settled
by their hash. Where one anchor stands in differing runs, the texts of the
first of each are brought together and compared window by window, by the function a caller gives.

Each task first settles the repeats among its own texts and passes on only the
earliest, so a string that fills a third of the corpus stays a short list.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.corpus import as_bytes, mix, steps
from supplyscore.sources.storage import reliable_checkpoint

NO_ID = 2**63 - 2**48  # rows without doc_id get numbers from here on by a hash of their text, later than all others
MANY = 1000  # runs of one anchor that may meet in one task; more are dealt by window

# A place in a text: checksum of the text (16 bits), first symbol (40), number of windows (6).
SIZE_BITS, START_BITS = 6, 40


def place(tie: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return (tie.astype(np.int64) << (START_BITS + SIZE_BITS)) | (start.astype(np.int64) << SIZE_BITS) | size


def start_of(places: np.ndarray) -> np.ndarray:
    return (places >> SIZE_BITS) & ((1 << START_BITS) - 1)


def size_of(places: np.ndarray) -> np.ndarray:
    return places & ((1 << SIZE_BITS) - 1)


def row_of(places: np.ndarray) -> np.ndarray:
    """The checksum of the text, which tells rows of one doc_id apart."""
    return places >> (START_BITS + SIZE_BITS)


@dataclass(frozen=True)
class Windows:
    """What a caller looks for.

    symbols: texts as bytes -> (hash-ready symbols, first symbol of each text and the end).
    hashes: (symbols, start, end) -> hash of each stretch, equal for equal ones.
    within: whether an earlier place in the same text counts, or only smaller doc_ids do.
    repeated: (symbols, begin, group, doc, place) -> which windows have an earlier equal in
    their group. Windows come sorted by group, then doc and place.
    """

    width: int
    anchor: int
    within: bool
    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    hasher: Callable[[np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]]
    repeated: Callable[..., np.ndarray]


def breaks(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def earlier_equal(group: np.ndarray, doc: np.ndarray, places: np.ndarray, within: bool) -> np.ndarray:
    """Which rows, sorted by group, doc and place, have an earlier row in their group.

    Rows without doc_id are not earlier than each other.
    """
    new = breaks(group)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.minimum(doc, NO_ID) != np.minimum(doc[first], NO_ID)
    if within:
        new = breaks(group, doc, row_of(places))
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later |= start_of(places) != start_of(places[first])
    return later


def runs_of(texts: list[bytes], how: Windows) -> tuple[np.ndarray, ...]:
    """Anchor hash, run hash, text number, first symbol and number of windows of each run."""
    symbols, first = how.symbols(texts)
    n_windows = len(symbols) - how.width + 1
    if n_windows <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, int, int, int))
    hashes = how.hasher(symbols)
    at = np.arange(len(symbols) - how.anchor + 1)
    grams = hashes(at, at + how.anchor)
    # Smallest hash of each window, with its place in the low half.
    least = (mix(grams) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, reach = how.width - how.anchor + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    text = np.repeat(np.arange(len(texts)), np.diff(first))[:n_windows]
    whole = np.flatnonzero(np.arange(n_windows) + how.width <= first[text + 1])
    if not len(whole):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, int, int, int))
    anchor = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.flatnonzero(breaks(anchor, text[whole]))
    end = np.append(begin[1:], len(whole)) - 1
    low, high = whole[begin], whole[end]
    return grams[anchor[begin]], hashes(low, high + how.width), text[low], low - first[text[low]], high - low + 1


def signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64, copy=False).view(np.int64)


def list_runs(batches: Iterator[pd.DataFrame], how: Windows) -> Iterator[pd.DataFrame]:
    """One row per run, with the repeats inside each step marked as settled."""
    for batch in batches:
        texts = as_bytes(batch["text"])
        ids = batch["doc"].to_numpy(np.int64)
        for part in steps(texts):
            some = texts[part]
            key, run, text, start, size = runs_of(some, how)
            ties = np.array([zlib.crc32(t) & 0xFFFF for t in some])
            doc, places = ids[part][text], place(ties[text], start, size)
            order = np.lexsort((places, doc, run, key))
            key, run, doc, places = signed(key)[order], signed(run)[order], doc[order], places[order]
            done = earlier_equal(key ^ run, doc, places, how.within) if len(key) else np.zeros(0, bool)
            yield pd.DataFrame({"route": np.where(done, places ^ doc, key), "run": run, "doc": doc, "place": places, "done": done})


def together(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    """All rows of a partition. Partitions grow in number with the data, not in size."""
    found = [b for b in batches if len(b)]
    return pd.concat(found, ignore_index=True) if found else None


def settle_runs(batches: Iterator[pd.DataFrame], within: bool) -> Iterator[pd.DataFrame]:
    """Mark runs with an earlier equal; the rest of an anchor with differing runs keeps its key."""
    rows = together(batches)
    if rows is None:
        return
    done = rows["done"].to_numpy()
    yield pd.DataFrame({"doc": rows["doc"][done], "place": rows["place"][done], "key": pd.array([None] * done.sum(), "Int64"), "runs": 0})
    key, run, doc, places = (rows[c].to_numpy()[~done] for c in ("route", "run", "doc", "place"))
    if not len(key):
        return
    order = np.lexsort((places, doc, run, key))
    key, run, doc, places = key[order], run[order], doc[order], places[order]
    equal = breaks(key, run)
    later = earlier_equal(np.cumsum(equal), doc, places, within)
    anchors = np.cumsum(breaks(key)) - 1
    kinds = np.bincount(anchors, weights=equal).astype(np.int64)[anchors]
    keep = later | (kinds > 1)
    keys = pd.array(key[keep], "Int64")
    keys[later[keep]] = None
    yield pd.DataFrame({"doc": doc[keep], "place": places[keep], "key": keys, "runs": kinds[keep]})


SEGMENTS = "route long, doc long, place long, chosen long, symbols binary"


def cut_segments(batches: Iterator[pd.DataFrame], how: Windows) -> Iterator[pd.DataFrame]:
    """The symbols of the runs to compare. Windows of an anchor with MANY runs are dealt by their hash."""
    for batch in batches:
        texts = [zlib.decompress(t) for t in batch["packed"]]
        for part in steps(texts):
            symbols, first = how.symbols(texts[part])
            if not len(symbols):
                continue
            hashes = how.hasher(symbols)
            rows = []
            for number, (doc, runs) in enumerate(zip(batch["doc"].iloc[part], batch["runs"].iloc[part])):
                for run in runs:
                    places = run["place"]
                    begin, size = int(first[number] + start_of(places)), int(size_of(places))
                    data = symbols[begin : begin + size + how.width - 1].tobytes()
                    parts = run["runs"] // MANY + 1
                    if parts == 1:
                        rows.append((run["key"], doc, places, -1, data))
                        continue
                    at = np.arange(begin, begin + size)
                    dealt = (mix(hashes(at, at + how.width)) % np.uint64(parts)).astype(np.int64)
                    for number_of_part in np.unique(dealt):
                        chosen = int(sum(1 << int(i) for i in np.flatnonzero(dealt == number_of_part)))
                        rows.append((hash((run["key"], int(number_of_part))), doc, places, chosen, data))
            yield pd.DataFrame(rows, columns=["route", "doc", "place", "chosen", "symbols"])


def compare_segments(batches: Iterator[pd.DataFrame], how: Windows, kind: np.dtype) -> Iterator[pd.DataFrame]:
    """Runs of windows that have an earlier equal among the segments of their route."""
    rows = together(batches)
    if rows is None:
        return
    rows = rows.sort_values("route", kind="stable", ignore_index=True)
    route = np.cumsum(breaks(rows["route"].to_numpy()))
    edges = np.flatnonzero(breaks(route))
    # Whole routes at a time, some hundred thousand windows together.
    sizes = np.cumsum(size_of(rows["place"].to_numpy()))
    cuts = [0]
    for a, b in zip(edges, [*edges[1:], len(rows)]):
        if sizes[b - 1] - (sizes[cuts[-1] - 1] if cuts[-1] else 0) > 200_000 or b == len(rows):
            cuts.append(int(b))
    for a, b in zip(cuts, cuts[1:]):
        yield from compare_some(rows.iloc[a:b], route[a:b], how, kind)


def compare_some(rows: pd.DataFrame, route: np.ndarray, how: Windows, kind: np.dtype) -> Iterator[pd.DataFrame]:
    symbols = np.frombuffer(b"".join(rows["symbols"]), kind)
    places, doc, chosen = (rows[c].to_numpy() for c in ("place", "doc", "chosen"))
    size = size_of(places)
    lengths = size + how.width - 1
    begin = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(rows)), size)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    wanted = (chosen[row] >> offset) & 1 == 1
    row, offset = row[wanted], offset[wanted]
    single = place(row_of(places)[row], start_of(places)[row] + offset, np.ones(len(row), np.int64))
    order = np.lexsort((single, doc[row], route[row]))
    row, offset, single = row[order], offset[order], single[order]
    found = how.repeated(symbols, begin[row] + offset, route[row], doc[row], single)
    yield pd.DataFrame({"doc": doc[row][found], "place": single[found]})


def spans_of(places: np.ndarray, width: int) -> np.ndarray:
    """Maximal stretches (start, end) of the symbols that windows at `places` cover."""
    if not len(places):
        return np.zeros((0, 2), np.int64)
    start, size = start_of(places), size_of(places)
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + size + width - 1)[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    return np.stack([start[new], end[np.append(np.flatnonzero(new)[1:], len(start)) - 1]], 1)


def identified(docs: DataFrame) -> DataFrame:
    """The text and `doc`: its doc_id or, without one, a number above NO_ID that equal texts share."""
    by_text = F.lit(NO_ID) + F.xxhash64("text").bitwiseAND(2**48 - 1)
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), by_text).alias("doc"), "text")


def packed(docs: DataFrame) -> DataFrame:
    """Texts as compressed bytes, which halves what a join by document moves."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            ties = [zlib.crc32(t) & 0xFFFF for t in texts]
            yield pd.DataFrame({"doc": batch["doc"], "tie": ties, "packed": [zlib.compress(t, 1) for t in texts]})

    return identified(docs).mapInPandas(run, "doc long, tie long, packed binary")


def by_text(places: DataFrame, columns: Column, name: str) -> DataFrame:
    tie = F.shiftright("place", START_BITS + SIZE_BITS).alias("tie")
    return places.groupBy("doc", tie).agg(F.collect_list(columns).alias(name))  # as many as a text has anchors


def repeated_places(docs: DataFrame, how: Windows, kind: np.dtype) -> DataFrame:
    """(doc, place) of all runs of windows that also stand earlier."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = identified(docs).mapInPandas(
        lambda b: list_runs(b, how), "route long, run long, doc long, place long, done boolean"
    )
    settled = reliable_checkpoint(
        runs.repartition(n, "route").mapInPandas(
            lambda b: settle_runs(b, how.within), "doc long, place long, key long, runs long"
        )
    )
    open_runs = by_text(settled.where("key IS NOT NULL"), F.struct("place", "key", "runs"), "runs")
    compared = (
        packed(docs)
        .join(open_runs, ["doc", "tie"])
        .mapInPandas(lambda b: cut_segments(b, how), SEGMENTS)
        .repartition(n, "route")
        .mapInPandas(lambda b: compare_segments(b, how, kind), "doc long, place long")
    )
    return settled.where("key IS NULL").select("doc", "place").union(compared)


def without_repeats(docs: DataFrame, how: Windows, kind: np.dtype, cut: Callable[[bytes, np.ndarray], tuple], schema: str) -> DataFrame:
    """doc_id and `cut` of each text and its repeated stretches, as the columns of `schema`."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = map(zlib.decompress, batch["packed"])
            rows = [
                cut(t, spans_of(np.array([] if p is None else p, np.int64), how.width)) for t, p in zip(texts, batch["places"])
            ]
            out = pd.DataFrame(rows, columns=names, dtype=object)
            out.insert(0, "doc_id", batch["doc"].astype("Int64").mask(batch["doc"] >= NO_ID))
            yield out

    places = by_text(repeated_places(docs, how, kind), F.col("place"), "places")
    return packed(docs).join(places, ["doc", "tie"], "left").mapInPandas(run, f"doc_id long, {schema}")
