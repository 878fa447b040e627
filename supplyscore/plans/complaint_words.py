"""The words that mark complaints in each product category, to learn what is wrong and not only how often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.functions.parse import parse_int
from supplyscore.functions.rates import ratio
from supplyscore.plans.model import Model
from supplyscore.sources.storage import reliable_checkpoint

WORD = r"[\p{L}\p{M}]+"  # letters and their accents


def scored_words(order_reviews: DataFrame) -> DataFrame:
    """The distinct lower-case words of each review with a readable score and at least one word."""
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    return order_reviews.select(
        "order_id",
        (parse_int("review_score") <= 2).alias("complaint"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words"),
    ).where(F.col("complaint").isNotNull() & (F.size("words") > 0))


def order_categories(model: Model) -> DataFrame:
    """Each distinct category among an order's items; unknown products have none."""
    products = model.raw.order_items.select("order_id", "product_id").distinct()
    return products.join(model.product_categories, "product_id", "left").select("order_id", "category").distinct()


def complaint_words(model: Model) -> DataFrame:
    """Per category and word: complaints and other reviews that contain it, and the lift of the two shares.

    A review counts once in each category of its order, and a word once in a review. Reviews of orders
    without items have category NULL. The lift says how much more often complaints contain the word than
    other reviews do; it is NULL where no other review has the word or the category has no complaints.
    """
    reviews = scored_words(model.raw.order_reviews).join(order_categories(model), "order_id", "left")
    # The NULL added to the words of each review counts the reviews themselves in the same pass.
    words = F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word")
    counts = reliable_checkpoint(
        reviews.select("category", "complaint", words)
        .groupBy("category", "word")
        .agg(F.count_if("complaint").alias("complaints"), F.count_if(~F.col("complaint")).alias("others"))
    )
    totals = counts.where("word IS NULL").select(
        F.col("category").alias("of_category"), F.col("complaints").alias("all_complaints"), F.col("others").alias("all_others")
    )
    found = counts.where("word IS NOT NULL").join(totals, F.col("category").eqNullSafe(F.col("of_category")))
    lift = ratio(ratio("complaints", "all_complaints"), ratio("others", "all_others"))
    return found.select("category", "word", "complaints", "others", lift.alias("lift"))
