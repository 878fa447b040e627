"""Find documents that hold passages of evaluation texts, also where words were replaced.

Every run of SPAN words, in documents and in benchmark items, is hashed under fixed
masks that leave some positions out, so a replaced word spoils only the masks that look at it.
Equal hashes give a place where an item may lie in a document. There both texts are
laid side by side and compared word by word. All steps are built-in column functions.

Items of fewer than SPAN words are looked up by a hash of all their words. Items of SPAN
words or one more have masks of their own, as a replaced word near an end spoils all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ("11011011", "11100111")  # 1: the word counts
END_MASKS = ("00111111", "11111100")
SPAN = 8
MIN_SCORE = 10
MISMATCH = 3
BROADCAST_SEEDS = 500_000  # rows of about 30 bytes


def word_array(text: str | Column) -> Column:
    """Small letters and digits of a text as words; null gives none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(words: Column, masks: tuple[str, ...]) -> Column:
    """Hashes of every run of words as long as the masks, first all under one mask, then under the next."""
    span = len(masks[0])

    def under(mask: str) -> Column:
        places = [k for k, bit in enumerate(mask) if bit == "1"]
        starts = F.sequence(F.lit(0), F.size(words) - span)
        return F.transform(starts, lambda i: F.xxhash64(F.lit(mask), *(F.get(words, i + k) for k in places)))

    return F.when(F.size(words) >= span, F.concat(*(under(m) for m in masks)))


def with_seeds(texts: DataFrame, place: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per seed: its hash, and the word at which it starts as `place`."""
    runs = F.size("words") - (len(masks[0]) - 1)
    rows = texts.withColumn("runs", runs).select("*", F.posexplode(seeds(F.col("words"), masks)).alias("n", "seed"))
    return rows.withColumn(place, (F.col("n") % F.col("runs")).cast("int")).drop("n", "runs", "words")


def mask_groups(items: DataFrame) -> list[tuple[tuple[str, ...], Column]]:
    """Masks of one length each, with the items they are for; only as many as the lengths of the items need."""
    size = F.size("item")
    short = {r.size for r in items.select(size.alias("size")).where(size.between(1, SPAN + 1)).distinct().collect()}
    groups = [(MASKS, size >= SPAN)]
    if short & {SPAN, SPAN + 1}:
        groups.append((END_MASKS, size.between(SPAN, SPAN + 1)))
    return groups + [(("1" * n,), size == n) for n in sorted(short) if n < SPAN]


def side_by_side(words: Column, item: Column, shift: Column) -> Column:
    """Whether each word of `item`, laid at word `shift`, is the same; without words beyond the text."""
    start = F.greatest(shift, F.lit(0))
    length = F.least(F.size(words), shift + F.size(item)) - start
    return F.zip_with(F.slice(words, start + 1, length), F.slice(item, start - shift + 1, length), lambda a, b: a == b)


def overlap_score(words: Column, item: Column, shift: Column) -> Column:
    """Best score of a stretch where `item`, laid at word `shift`, matches: +1 a word, -MISMATCH a wrong one."""
    step = lambda s, hit: F.greatest(s["run"] + F.when(hit, 1).otherwise(-MISMATCH), F.lit(0))
    zero = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(
        side_by_side(words, item, shift),
        zero,
        lambda s, hit: F.struct(step(s, hit).alias("run"), F.greatest(s["best"], step(s, hit)).alias("best")),
        lambda s: s["best"],
    )


def nearly_whole(words: Column, item: Column, shift: Column, min_score: int) -> Column:
    """Whether all words of `item` but one stand at `shift`, for items in which a replaced word can keep the score below `min_score`."""
    equal = F.size(F.filter(side_by_side(words, item, shift), lambda same: same))
    return F.size(item).between(SPAN, min_score + MISMATCH) & (equal >= F.size(item) - 1)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """One row per document: n_items, items (sorted item_ids found in it), score, contaminated and text_hash.

    An item is found where a stretch of it reaches `min_score`, for example ten equal words in a
    row. Items too short to reach it with a replaced word are found whole or with one word replaced,
    items of fewer than SPAN words only whole: an item of one word is found in every text with that word.
    Null and empty texts hold no items; repeated rows give repeated results; other columns
    are ignored. Benchmark rows without text or item_id are skipped.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", word_array("text").alias("item")).distinct()
    groups = mask_groups(items)
    named = items.select("item_id", F.col("item").alias("words"), "item")
    item_seeds = reduce(DataFrame.union, (with_seeds(named.where(fits).drop("item"), "item_at", m) for m, fits in groups)).distinct()
    # The benchmark is broadcast after a look at its size; a larger one is joined by a shuffle.
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    worded = keyed.select("doc_id", "text_hash", word_array("text").alias("words"))
    hits = (
        reduce(DataFrame.union, (with_seeds(worded, "doc_at", masks) for masks, _ in groups))
        .join(item_seeds, "seed")
        .select("doc_id", "text_hash", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
        .join(items, "item_id")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("item_id", "shift", "item")).alias("hits"))  # at most the length of one text
    )
    hits = hits.withColumnsRenamed({"doc_id": "hit_doc_id", "text_hash": "hit_text_hash"})
    same_row = F.col("doc_id").eqNullSafe(F.col("hit_doc_id")) & (F.col("text_hash") == F.col("hit_text_hash"))
    checked = keyed.join(hits, same_row, "left").select(
        "doc_id", "text_hash", F.when(F.col("hits").isNotNull(), word_array("text")).alias("words"), "hits"
    )
    scored = checked.select(
        "doc_id",
        "text_hash",
        F.transform(
            "hits",
            lambda h: F.struct(
                h["item_id"].alias("item_id"),
                overlap_score(F.col("words"), h["item"], h["shift"]).alias("score"),
                F.least(F.lit(min_score), F.size(h["item"])).alias("needed"),
                nearly_whole(F.col("words"), h["item"], h["shift"], min_score).alias("nearly_whole"),
            ),
        ).alias("scores"),
    )
    found = F.filter("scores", lambda s: (s["score"] >= s["needed"]) | s["nearly_whole"])
    items_found = F.coalesce(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["item_id"]))), F.array().cast("array<long>"))
    best = F.coalesce(F.array_max(F.transform("scores", lambda s: s["score"])), F.lit(0))
    scored = scored.select("doc_id", "text_hash", items_found.alias("items"), best.alias("score"))
    n_items = F.size("items").cast("long")
    return scored.select("doc_id", n_items.alias("n_items"), "items", "score", (n_items > 0).alias("contaminated"), "text_hash")
