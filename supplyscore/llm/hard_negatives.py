"""Mine hard negatives: rows of other labels that score nearly as high for an anchor as a row of its own label.

Every search asks for the best rows of an anchor within windows of scores, for one threshold after the other. A row is
indexed by dimension, but leaves out its first dimensions as long as their norm cannot lift a score to
the threshold. Partial scores are added up dimension by dimension, and pairs go once the norms of what remains
cannot make up for what is missing. The threshold is lowered until the anchors' windows are full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.sources.storage import reliable_checkpoint

BLOCK_ROWS = 8192  # rows that one task indexes
BLOCK_ANCHORS = 4096  # anchors that one task searches for
AT_ONCE = 64  # anchors whose partial scores are held together
PAIRS = 1 << 16  # pairs scored exactly at once
GROUP = 8  # dimensions whose postings are read together
FIRST, LOWER, LAST = 0.8, 0.75, 0.05  # thresholds, as parts of the highest score that is possible
LOWEST, HIGHEST = -(2**62), 2**62
FOUND = "anchor_id long, window long, high long, vec_id long, score long"


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; components that shorter vectors lack are 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


class Postings:
    """Rows indexed by dimension, light dimensions first, so that rows can leave out many."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        self.order = np.argsort((vectors.astype(float) ** 2).sum(0), kind="stable")
        self.starts = np.arange(0, vectors.shape[1], GROUP)
        self.vectors, self.norms = self.arranged(vectors)

    def arranged(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors by light dimensions first, and the norms of what stands before each group of dimensions and of all."""
        vectors = vectors[:, self.order].astype(float)
        squares = np.cumsum(np.add.reduceat(vectors**2, self.starts, axis=1), axis=1)
        return vectors, np.sqrt(np.pad(squares, ((0, 0), (1, 0)))) * (1 + 1e-9)  # rounding never hides a pair

    def reach(self, anchors: np.ndarray, least: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of the wanted pairs whose score is at least the anchor's number in `least`."""
        own, norms = self.arranged(anchors)
        needed = (least / np.maximum(norms[:, -1], 1e-9)).min()
        left_out = (self.norms[:, 1:] < needed).sum(1)
        rows = np.argsort(left_out, kind="stable")
        rows = rows[left_out[rows] < len(self.starts)]
        scores = np.zeros((len(own), len(rows)))
        for group in range(len(self.starts) - 1, -1, -1):
            posted = np.searchsorted(left_out[rows], group, "right")
            part = slice(self.starts[group], self.starts[group] + GROUP)
            scores[:, :posted] += own[:, part] @ self.vectors[rows[:posted], part].T
            if group in (len(self.starts) // 2, 0):
                rest = np.maximum(left_out[rows], group)
                close = (scores + norms[:, rest] * self.norms[rows, rest] >= least[:, None] - 0.5) & wanted[:, rows]
                some = close.any(0)
                rows, scores, close = rows[some], scores[:, some], close[:, some]
        anchor, at = np.nonzero(close) if len(rows) else np.zeros((2, 0), np.int64)
        row, cuts = rows[at], range(PAIRS, len(at), PAIRS)
        both = zip(np.split(anchor, cuts), np.split(row, cuts))
        score = np.concatenate([np.einsum("ij,ij->i", anchors[a], self.exact[r]) for a, r in both])
        enough = score >= least[anchor]
        return anchor[enough], row[enough], score[enough]


def fill_windows(postings: Postings, anchors: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
    """(anchor, window, row, score) of the k best wanted rows, or all there are, in each anchor's windows of scores."""
    floor, most = low.min(1), high.max(1)
    most = np.minimum(postings.arranged(anchors)[1][:, -1] * postings.norms[:, -1].max(), most)
    open_, part, out = np.arange(len(anchors)), FIRST, []
    while len(open_):
        least = np.where(part > LAST, np.maximum(part * most, floor), floor)[open_]
        least = np.where(most[open_] > 0, least, floor[open_])
        anchor, row, score = postings.reach(anchors[open_], least, wanted[open_])
        order = np.lexsort((row, -score, anchor))
        anchor, row, score = anchor[order], row[order], score[order]
        full, best = np.ones(len(open_), bool), []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[open_[anchor], w]) & (score <= high[open_[anchor], w]))
            found = np.bincount(anchor[inside], minlength=len(open_))
            full &= (found >= k) | (low[open_, w] > high[open_, w])
            rank = np.arange(len(inside)) - np.repeat(np.cumsum(found) - found, found)
            best.append((w, inside[rank < k]))
        done = full | (least <= floor[open_])
        for w, at in best:
            at = at[done[anchor[at]]]
            out.append(np.stack([open_[anchor[at]], np.full(len(at), w), row[at], score[at]]))
        open_, part = open_[~done], part * LOWER
    return out


def search_block(anchors: pd.DataFrame, rows: pd.DataFrame, same: bool, k: int) -> pd.DataFrame:
    """The best rows of one block for one block of anchors."""
    rows = rows.sort_values("vec_id")  # of equal scores the smaller vec_id comes first
    width, found = max(map(len, [*anchors["vector"], *rows["vector"], [0]])), []
    if len(anchors) and len(rows):
        postings, vectors = Postings(matrix(rows["vector"], width)), matrix(anchors["vector"], width)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        slots = anchors["windows"].map(len).max()
        bounds = np.full((3, len(anchors), slots), [[[0]], [[HIGHEST]], [[LOWEST]]])  # unused windows hold no score
        for i, windows in enumerate(anchors["windows"]):
            for w, window in enumerate(windows):
                bounds[:, i, w] = window["window"], window["low"], window["high"]
        own_id, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        for begin in range(0, len(anchors), AT_ONCE):
            some = slice(begin, begin + AT_ONCE)
            wanted = ((own_label[some, None] == labels) == same) & (own_id[some, None] != ids)
            for a, w, row, score in fill_windows(postings, vectors[some], wanted, bounds[1, some], bounds[2, some], k):
                a = a + begin
                found.append(np.stack([own_id[a], bounds[0, a, w], bounds[2, a, w], ids[row], score]))
    found = np.concatenate(found, 1) if found else np.zeros((5, 0), np.int64)
    return pd.DataFrame(found.T, columns=["anchor_id", "window", "high", "vec_id", "score"])


def search(anchors: DataFrame, rows: DataFrame, same: bool, k: int, blocks: tuple[int, int]) -> DataFrame:
    """The k best rows (rank 1 to k) of the same or another label in each window of each anchor.

    Each block of anchors meets each block of rows in a task of its own.
    """
    keys, deal = ["anchor_block", "row_block"], lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    anchors = anchors.withColumn(keys[0], deal(blocks[0])).withColumn(keys[1], each(blocks[1]))
    rows = rows.toDF(*rows.columns)  # columns apart from those of the anchors
    rows = rows.withColumn(keys[1], deal(blocks[1])).withColumn(keys[0], each(blocks[0]))
    found = anchors.groupBy(keys).cogroup(rows.groupBy(keys)).applyInPandas(
        lambda a, r: search_block(a, r, same, k), FOUND
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the vector in whole numbers of 1/scale, of all complete rows; one for each vec_id."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    vector = F.transform(values, lambda x: F.floor(x * scale))
    least = F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(least).select("vec_id", "row.*")


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score close below.

    `rows` has vec_id, embedding and label; `anchors` tells which vec_ids are anchors. Scores are inner products of
    floor(scale * x), and must fit into a long; equal scores are ranked by vec_id. A negative scores at least `percent` of the
    positive and no more than it. Rows without vec_id, label or vector, or with a component that is null or
    not finite, take no part. Of rows that share a vec_id, the one with the smallest label and vector counts.
    Components that shorter vectors lack are 0. Other columns are ignored.
    """
    rows = reliable_checkpoint(whole_vectors(rows, scale))
    chosen = rows.where(anchors)
    blocks = max(1, -(-chosen.count() // BLOCK_ANCHORS)), max(1, -(-rows.count() // BLOCK_ROWS))
    window = lambda of, low, high: F.struct(of.cast("long").alias("window"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anywhere = F.array(window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    best = search(chosen.withColumn("windows", anywhere), rows, True, positives, blocks)
    close = window(F.col("vec_id"), F.ceil(F.col("score") * percent / 100), F.col("score"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(close).alias("windows"))  # `positives` at most
    return search(chosen.join(windows, "vec_id"), rows, False, negatives, blocks).select(
        "anchor_id",
        F.col("window").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
