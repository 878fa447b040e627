"""Seller ranking: members, dense rank, tie-inclusive cumulative share, ABC and traffic light.

Cumulative shares need a global order over all sellers. An unpartitioned window
would sort every seller in one task, so `descending_totals` splits the order into
value buckets instead: a bucket is a monotone function of the value (a quarter
octave on a log2 scale, sign aware), so ties always share a bucket and the bucket
order is the value order. Per bucket we keep the sum, the count and the number of
distinct values; that table has at most about 1,100 rows per ranking group,
whatever the data size, and its running offsets are joined back. Inside a bucket
an ordinary window, partitioned by bucket, finishes the job. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.functions.rates import ratio
from supplyscore.settings import DEFAULT, Settings
from supplyscore.sources.storage import reliable_checkpoint

# Quarter-octave buckets: 4 buckets per doubling of the value.
_BUCKETS_PER_OCTAVE = 4


def value_bucket(value: Column) -> Column:
    """Monotone, tie-preserving bucket of a numeric value; NULL stays NULL."""
    v = value.cast("double")
    octave = F.floor(F.log2(F.abs(v)) * _BUCKETS_PER_OCTAVE)
    return (
        F.when(v > 0, F.lit(100000) + octave)
        .when(v < 0, F.lit(-100000) - octave)
        .when(v == 0, F.lit(0))
        .cast("bigint")
    )


def descending_totals(
    df: DataFrame,
    value: str,
    partition: Sequence[str] = (),
    prefix: str = "_",
    totals: Sequence[str] = (),
    materialize: bool = True,
) -> DataFrame:
    """Add running figures for a descending order of `value` within `partition`.

    Adds `{prefix}cum`: the sum of `value` over rows whose value is at least this
    row's (ties included); `{prefix}dense`: dense rank by falling value;
    `{prefix}before`: rows with a strictly greater value; `{prefix}ties`: rows
    sharing this row's value; `{prefix}total` and `{prefix}members`: sum and row
    count of the partition; and `{prefix}total_<c>` for every column in `totals`.
    `value` must not be NULL.

    Rows are first combined per distinct value (map-side, so a value shared by a
    third of all rows becomes one row), windows run over distinct values inside
    each value bucket, the offsets of the buckets are added, and the figures are
    joined back to the rows by value. With `materialize` the
    input rows, typically an aggregate of a fact, are checkpointed first, so the
    fact behind them is scanned once although two passes read them.
    """
    part = list(partition)
    if materialize:
        df = reliable_checkpoint(df)
    b = f"{prefix}bucket"
    per_value = df.groupBy(*part, value).agg(
        F.sum(value).alias(f"{prefix}vsum"),
        F.count(F.lit(1)).alias(f"{prefix}ties"),
        *[F.sum(c).alias(f"{prefix}v_{c}") for c in totals],
    ).withColumn(b, value_bucket(F.col(value)))
    in_bucket = Window.partitionBy(*part, b).orderBy(F.col(value).desc())
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = per_value.select(
        "*",
        F.sum(f"{prefix}vsum").over(upto).alias(f"{prefix}lcum"),
        F.row_number().over(in_bucket).alias(f"{prefix}ldense"),
        (F.sum(f"{prefix}ties").over(upto) - F.col(f"{prefix}ties")).alias(f"{prefix}lbefore"),
    )
    per_bucket = local.groupBy(*part, b).agg(
        F.sum(f"{prefix}vsum").alias(f"{prefix}bsum"),
        F.count(F.lit(1)).alias(f"{prefix}bdistinct"),
        F.sum(f"{prefix}ties").alias(f"{prefix}bn"),
        *[F.sum(f"{prefix}v_{c}").alias(f"{prefix}b_{c}") for c in totals],
    )
    above = Window.partitionBy(*part).orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    offsets = per_bucket.select(
        *part,
        b,
        F.coalesce(F.sum(f"{prefix}bsum").over(above), F.lit(0)).alias(f"{prefix}off_sum"),
        F.coalesce(F.sum(f"{prefix}bdistinct").over(above), F.lit(0)).alias(f"{prefix}off_dense"),
        F.coalesce(F.sum(f"{prefix}bn").over(above), F.lit(0)).alias(f"{prefix}off_pos"),
        F.sum(f"{prefix}bsum").over(whole).alias(f"{prefix}total"),
        F.sum(f"{prefix}bn").over(whole).alias(f"{prefix}members"),
        *[F.sum(f"{prefix}b_{c}").over(whole).alias(f"{prefix}total_{c}") for c in totals],
    )
    figures = local.join(offsets, [*part, b], "inner").select(
        *part,
        value,
        (F.col(f"{prefix}off_sum") + F.col(f"{prefix}lcum")).alias(f"{prefix}cum"),
        (F.col(f"{prefix}off_dense") + F.col(f"{prefix}ldense")).cast("int").alias(f"{prefix}dense"),
        (F.col(f"{prefix}off_pos") + F.col(f"{prefix}lbefore")).alias(f"{prefix}before"),
        f"{prefix}ties",
        f"{prefix}total",
        f"{prefix}members",
        *[f"{prefix}total_{c}" for c in totals],
    )
    return df.join(figures, [*part, value], "inner")


def top_k_sum(ranked: DataFrame, value: str, k: Column, prefix: str = "_") -> Column:
    """Aggregate: the sum of `value` over the first k rows of the descending order.

    Within a tie group every row has the same value, so which tied rows a
    tie-breaker would pick does not change the sum: each group adds its value
    times the number of its rows that fall within the first k. Use on the rows
    of one distinct value each (see `distinct_values`).
    """
    taken = F.least(F.greatest(k - F.col(f"{prefix}before"), F.lit(0)), F.col(f"{prefix}ties"))
    return F.sum(F.col(value) * taken)


def distinct_values(ranked: DataFrame, value: str, extra: Sequence[str] = (), prefix: str = "_") -> DataFrame:
    """One row per distinct value of a ranked table, with its group figures."""
    return ranked.select(value, f"{prefix}before", f"{prefix}ties", *extra).dropDuplicates([value])


def share_at_most(cum: Column, total: Column, pct: int) -> Column:
    """cum / total <= pct / 100, compared exactly without division."""
    return F.when(total > 0, cum * 100 <= total * pct).when(total < 0, cum * 100 >= total * pct)


def abc_class(cum: Column, total: Column, share: Column, settings: Settings = DEFAULT) -> Column:
    """'A', 'B' or 'C' by cumulative share; NULL where the share is NULL."""
    return (
        F.when(share.isNull(), F.lit(None).cast("string"))
        .when(share_at_most(cum, total, settings.abc_a_pct), "A")
        .when(share_at_most(cum, total, settings.abc_b_pct), "B")
        .otherwise("C")
    )


def otd_status(on_time: Column, known: Column, settings: Settings = DEFAULT) -> Column:
    """Traffic light of handover punctuality: 1 green, 2 amber, 3 red; NULL when unknown.

    Compared on the counts, so 19 of 20 is exactly 95 %.
    """
    return (
        F.when((known.isNull()) | (known == 0), F.lit(None).cast("int"))
        .when(on_time * 100 >= known * settings.otd_green_pct, 1)
        .when(on_time * 100 >= known * settings.otd_amber_pct, 2)
        .otherwise(3)
    )


# Per-seller partial sums that can be re-added after unknown ids are merged.
_SELLER_SUMS = {
    "order_items": lambda: F.count(F.lit(1)),
    "revenue": lambda: F.sum("price_brl"),
    "on_time_handovers": lambda: F.count_if(F.col("handover_on_time") == 1),
    "known_handovers": lambda: F.count(F.col("handover_on_time")),
    "late_handovers": lambda: F.count_if(F.col("handover_on_time") == 0),
    "processing_sum": lambda: F.sum(F.col("seller_processing_days").cast("bigint")),
    "processing_n": lambda: F.count(F.col("seller_processing_days")),
    "complaint_sum": lambda: F.sum(F.col("is_complaint").cast("bigint")),
    "complaint_n": lambda: F.count(F.col("is_complaint")),
}
_COUNT_SUMS = ("order_items", "on_time_handovers", "known_handovers", "late_handovers",
               "processing_n", "complaint_n")


def seller_members(
    items: DataFrame,
    sellers: DataFrame,
    keys: Sequence[str] = (),
    include_idle: bool = True,
) -> DataFrame:
    """Per-seller sums over item rows, one member per known seller plus one for unknown ids.

    `sellers` has one row per known seller_id, optionally with attribute columns
    (city, state) that are carried along. Items are first aggregated by their raw
    seller id (map-side combined, so a seller holding a third of all items costs
    one row per task) and matched with the known sellers on the same hash
    partitioning. Ids absent from the
    seller table are merged into one member whose seller_id (and attributes) are
    NULL; the regrouping shuffles aggregated rows only. With `include_idle`, known sellers without items are members with zero
    counts and NULL sums. `keys` adds grouping columns such as a quarter; idle
    sellers are not repeated per key.
    """
    keys = list(keys)
    attrs = [c for c in sellers.columns if c != "seller_id"]
    per_id = items.groupBy(*keys, "seller_id").agg(*[f().alias(n) for n, f in _SELLER_SUMS.items()])
    known = sellers.select("seller_id", *attrs, F.lit(True).alias("_known"))
    how = "full" if include_idle and not keys else "left"
    matched = per_id.join(known, "seller_id", how)
    # Regroup the aggregated rows: known ids stay one row each, unknown ids merge into one.
    member = F.when(F.col("_known"), F.col("seller_id"))
    merged = matched.groupBy(*keys, member.alias("seller_id")).agg(
        *[F.first(a).alias(a) for a in attrs],
        *[F.sum(n).alias(n) for n in _SELLER_SUMS],
    )
    return merged.select(
        *keys,
        "seller_id",
        *attrs,
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) if n in _COUNT_SUMS
          else F.col(n).cast("decimal(22,2)").alias(n) if n == "revenue" else F.col(n)
          for n in _SELLER_SUMS],
    )


def with_seller_rates(members: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add supplier_otd, avg_processing_days, supplier_complaint_rate and otd_status."""
    return members.select(
        "*",
        ratio("on_time_handovers", "known_handovers").alias("supplier_otd"),
        ratio("processing_sum", "processing_n").alias("avg_processing_days"),
        ratio("complaint_sum", "complaint_n").alias("supplier_complaint_rate"),
        otd_status(F.col("on_time_handovers"), F.col("known_handovers"), settings).alias("otd_status"),
    )


def classify_revenue(
    members: DataFrame,
    partition: Sequence[str] = (),
    settings: Settings = DEFAULT,
    totals: Sequence[str] = (),
    materialize: bool = True,
) -> DataFrame:
    """Add revenue_rank, revenue_total, cumulative_share and abc_class within `partition`.

    `totals` names further columns whose partition sums are added as `<c>_total`.
    A NULL revenue ranks as 0 and has no share or class. Ties share their rank,
    share and class, because each member's share counts all members earning at
    least as much.
    """
    ranked = descending_totals(
        members.withColumn("_rank_value", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))),
        "_rank_value",
        partition,
        prefix="_r",
        totals=totals,
        materialize=materialize,
    )
    share = F.when(F.col("revenue").isNotNull(), ratio(F.col("_rcum"), F.col("_rtotal")))
    return ranked.select(
        *[c for c in members.columns],
        F.col("_rdense").alias("revenue_rank"),
        F.col("_rtotal").alias("revenue_total"),
        *[F.col(f"_rtotal_{c}").alias(f"{c}_total") for c in totals],
        share.alias("cumulative_share"),
        abc_class(F.col("_rcum"), F.col("_rtotal"), share, settings).alias("abc_class"),
    )
