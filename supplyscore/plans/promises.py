"""Promise each new order a delivery date that most orders like it would meet.

A day too late costs much more than a day too early, and the cheapest promise is the day by which a fixed
share of such orders arrive. "Such orders" are those of the same seller to the same customer state. Few sellers
have many of them, so their delivery days are mixed with those of the lane between the two states, and these in turn
with those of all orders. The more orders a seller or lane has, the less its promise leans on the wider group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.plans.model import Model
from supplyscore.sources.storage import reliable_checkpoint

ON_TIME = 0.92  # share of orders that arrive by their promise: a day late costs 0.92, a day early 0.08
MAX_DAYS = 180  # slower deliveries count as this slow
SETTLED_DAYS = 60  # younger orders teach nothing yet, since their slow deliveries are still to come
LEAN = 200  # orders of the wider group that are mixed into each narrower one
DAYS_WITHOUT_PAST = 30  # the promise where nothing was delivered before


def delivery_days(counts: DataFrame, *keys: str) -> DataFrame:
    """Per group, `n` orders and a map from delivery days to orders. A map has MAX_DAYS + 1 entries at most."""
    per_day = counts.groupBy(*keys, "days").agg(F.sum("n").alias("n"))
    return per_day.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("days", "n"))).alias("days"), F.sum("n").alias("n"))


def mixed(days: str, n: str, wider: Column) -> Column:
    """Share of orders per delivery day (an array) in a group, mixed with LEAN orders of the wider group."""

    def share_on(share: Column, day: Column) -> Column:
        own = F.coalesce(F.try_element_at(F.col(days), day), F.lit(0))
        return (own + LEAN * share) / (F.coalesce(n, F.lit(0)) + LEAN)

    return F.transform(wider, share_on)


def day_reached(shares: Column) -> Column:
    """The first day by which the share ON_TIME has arrived."""
    start = F.struct(F.lit(0.0).alias("arrived"), F.lit(0).alias("day"))

    def step(so_far: Column, share: Column) -> Column:
        arrived = so_far["arrived"] + share
        late = (arrived < ON_TIME - 1e-9).cast("int")
        return F.struct(arrived.alias("arrived"), (so_far["day"] + late).alias("day"))

    return F.aggregate(shares, start, step, lambda end: end["day"])


def shipments(model: Model, first: dt.date, last: dt.date) -> DataFrame:
    """One row per order and seller, with what is known at purchase, and `days` where delivered before `first`."""
    delivered = F.col("delivered_ts").cast("date")
    timely = (F.col("delivered_ts") >= F.col("purchase_ts")) & (delivered < F.lit(first))
    orders = model.clean_orders.select(
        "order_id",
        "customer_id",
        F.col("purchase_ts").cast("date").alias("purchase_date"),
        delivered.alias("delivered_date"),
        F.when(timely, F.datediff(delivered, F.col("purchase_ts").cast("date"))).alias("days"),
    ).where(F.col("purchase_date") <= F.lit(last))
    is_new = F.col("purchase_date") >= F.lit(first)
    settled = F.col("purchase_date") <= F.lit(first - dt.timedelta(SETTLED_DAYS))
    used = orders.where(is_new | (settled & F.col("days").isNotNull())).withColumn("is_new", is_new)
    sellers = model.clean_order_items.select("order_id", "seller_id").distinct()
    states = model.customer_states.select("customer_id", F.coalesce(F.trim("state"), F.lit("")).alias("customer_state"))
    # Repeated rows of an order are equal.
    return (
        used.dropDuplicates(["order_id"])
        .join(sellers, "order_id", "left")
        .join(states, "customer_id", "left")
        .fillna("", ["seller_id", "customer_state"])
    )


def promised_dates(model: Model, first: dt.date = dt.date(2018, 6, 1), last: dt.date = dt.date(2018, 8, 31)) -> DataFrame:
    """One row per order bought from `first` to `last`: purchase, promised and delivered date.

    Promises rest on deliveries before `first`, and on the sellers and the customer of the order. Orders
    from several sellers get the latest of their promises, orders without items that of their group without sellers.
    """
    rows = reliable_checkpoint(shipments(model, first, last))
    past, new = rows.where("NOT is_new"), rows.where("is_new")
    sellers = model.seller_places.select("seller_id", F.coalesce(F.trim("state"), F.lit("")).alias("seller_state"))
    lane = ["seller_state", "customer_state"]

    # Summed per seller, customer state and day before the seller's state is looked up.
    counts = past.groupBy("seller_id", "customer_state", F.least("days", F.lit(MAX_DAYS)).alias("days")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(sellers, "seller_id", "left").fillna("", ["seller_state"])
    overall = {r["days"]: r["n"] for r in counts.groupBy("days").agg(F.sum("n").alias("n")).collect()} or {DAYS_WITHOUT_PAST: 1}
    total = sum(overall.values())
    everywhere = F.array(*[F.lit(overall.get(day, 0) / total) for day in range(MAX_DAYS + 1)])
    lanes = delivery_days(counts, *lane).select(*lane, F.col("days").alias("lane_days"), F.col("n").alias("lane_n"))

    wanted = new.select("seller_id", "customer_state").distinct()
    promises = (
        wanted.join(sellers, "seller_id", "left")
        .fillna("", ["seller_state"])
        .join(lanes, lane, "left")
        .join(delivery_days(counts, "seller_id", "customer_state"), ["seller_id", "customer_state"], "left")
        .select("seller_id", "customer_state", day_reached(mixed("days", "n", mixed("lane_days", "lane_n", everywhere))).alias("promise"))
    )
    return (
        new.join(promises, ["seller_id", "customer_state"])
        .groupBy("order_id")
        .agg(F.max("purchase_date").alias("purchase_date"), F.max("promise").alias("promise"), F.max("delivered_date").alias("delivered_date"))
        .select("order_id", "purchase_date", F.date_add("purchase_date", F.col("promise")).alias("promised_date"), "delivered_date")
    )
