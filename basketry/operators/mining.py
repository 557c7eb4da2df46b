"""Exact frequent-itemset mining on DataFrames.

Semantics
---------
* ``N`` counts every non-NULL basket, empty ones included; identical baskets
  count separately.
* ``min_count = ceil(min_support * N)`` in double arithmetic (so
  ``0.07 * 100`` gives 8), and an itemset is frequent when at least
  ``min_count`` baskets hold all of its items.  At support 0 only itemsets
  that occur are reported.
* Every non-empty frequent itemset is reported with its exact count: no
  length cap, not only closed or maximal sets.  Items come out ascending.

Plan
----
The miner is level-wise and runs entirely as DataFrame jobs:

1. Count single items (``explode`` + ``groupBy`` with map-side partial
   counts) and keep the frequent ones.
2. Reduce every basket to its frequent items (in place against an inlined
   array when there are few of them, else a join against the frequent items)
   and merge identical reduced baskets into one weighted row.  A hot basket shape that
   holds a third of all rows collapses map-side before any shuffle.
3. Level ``k`` keeps a *projected* table of ``(prefix, tail, weight)`` rows:
   a frequent ``k``-itemset ``prefix`` found in some baskets, and the items of
   those baskets that sort after the prefix.  Level ``k+1`` extends each prefix
   by each tail item inside the row (no join), sums weights per new prefix and
   keeps the frequent ones: the shuffle carries one row per candidate and
   partition, never the tails.  A join with each frequent prefix's parent (broadcast when small)
   keeps only rows whose prefix is frequent and cuts every tail to the items
   that extend the parent to a frequent set (the Apriori property).  Each projection is persisted; every few levels, and for the final result, a reliable checkpoint in
   the shared checkpoint folder cuts the lineage, so a lost executor costs at
   most a few levels.

All grouping is on itemset keys with partial aggregation, so no group is
ever gathered into one task.  Only scalar counts reach Spark's driver, plus
the frequent items themselves when a checked count shows there are at most
``INLINE_ITEMS_LIMIT`` of them (inlined as an array literal, like a small
broadcast).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ordering import dense_position
from basketry.session import (
    BROADCAST_ROW_LIMIT,
    CHECKPOINT_EVERY,
    cut_lineage,
    materialize,
    maybe_broadcast,
)


def check_fraction(name: str, value: float) -> float:
    """Reject thresholds outside [0, 1]."""
    if value is None or not (0.0 <= float(value) <= 1.0):
        raise ValueError(f"{name} must lie in [0, 1], got {value!r}")
    return float(value)


def min_count_for(min_support: float, n: int) -> int:
    """``ceil(min_support * n)`` in double arithmetic."""
    return int(math.ceil(check_fraction("min_support", min_support) * float(n)))


def _non_null(baskets: DataFrame, items: str) -> DataFrame:
    return baskets.select(F.col(items).alias("items")).where(F.col("items").isNotNull())


def support_threshold(baskets: DataFrame, min_support: float, items: str = "items") -> DataFrame:
    """One row: ``n`` baskets, ``min_support`` and ``min_count = ceil(min_support * n)``."""
    check_fraction("min_support", min_support)
    return (
        _non_null(baskets, items)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "n",
            F.lit(float(min_support)).alias("min_support"),
            F.ceil(F.lit(float(min_support)) * F.col("n").cast("double")).cast("bigint").alias("min_count"),
        )
    )


def item_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """``item, freq``: for every item, the number of baskets holding it.

    Baskets are expected to hold each item once (validated baskets do).
    """
    return (
        _non_null(baskets, items)
        .select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def frequent_items(baskets: DataFrame, min_count: int, items: str = "items") -> DataFrame:
    """``item, freq`` for the items held by at least ``min_count`` baskets."""
    return item_counts(baskets, items).where(F.col("freq") >= F.lit(max(int(min_count), 1)))


def rank_items(frequent: DataFrame) -> DataFrame:
    """``item, freq, rank``: dense 0-based rank by descending freq, ties by ascending item."""
    ranked = dense_position(frequent, [F.col("freq").desc(), F.col("item").asc()], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


@dataclass
class MiningResult:
    """Frequent itemsets with the figures that produced them."""

    itemsets: DataFrame  # items ARRAY<T> ascending, freq BIGINT
    singles: DataFrame  # item T, freq BIGINT: the frequent single items
    n: int
    min_support: float
    min_count: int


# Up to this many frequent items are inlined into the plan as an array literal
# to cut baskets in place (the same data movement as a broadcast, checked
# against the actual count); above it, baskets are cut with a join.
INLINE_ITEMS_LIMIT = 1000


def _reduce_baskets(baskets: DataFrame, singles: DataFrame, n_singles: int) -> DataFrame:
    """Each basket cut to its frequent items (ascending), identical ones merged with a weight."""
    item_type = baskets.schema["items"].dataType
    if n_singles <= INLINE_ITEMS_LIMIT:
        frequent = [row["item"] for row in singles.select("item").collect()]
        cut = F.sort_array(F.array_intersect("items", F.lit(frequent).cast(item_type)))
        per_basket = baskets.select(cut.alias("items"))
    else:
        exploded = baskets.withColumn("_bid", F.monotonically_increasing_id()).select(
            "_bid", F.explode("items").alias("item")
        )
        kept = exploded.join(maybe_broadcast(singles.select("item"), n_singles), "item")
        per_basket = kept.groupBy("_bid").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return per_basket.groupBy("items").agg(F.count(F.lit(1)).alias("w"))


def _first_level(reduced: DataFrame) -> DataFrame:
    """Projected rows ``(prefix, tail, w)`` for every single item of every basket."""
    entry = F.transform(
        F.sequence(F.lit(1), F.size("items")),
        lambda i: F.struct(
            F.array(F.element_at("items", i)).alias("prefix"),
            F.slice("items", i + 1, F.size("items") - i).alias("tail"),
        ),
    )
    return reduced.where(F.size("items") > 1).select("w", F.inline(entry)).where(F.size("tail") > 0)


def _extend(projected: DataFrame) -> DataFrame:
    """Extend each prefix by each of its tail items, keeping the rest of the tail."""
    entry = F.transform(
        F.sequence(F.lit(1), F.size("tail")),
        lambda i: F.struct(
            F.concat("prefix", F.array(F.element_at("tail", i))).alias("prefix"),
            F.slice("tail", i + 1, F.size("tail") - i).alias("tail"),
        ),
    )
    return projected.select("w", F.inline(entry))


def _next_projection(extended: DataFrame, level: DataFrame, n_level: int, k: int, broadcast_limit: int) -> DataFrame:
    """Rows of frequent ``k``-prefixes, their tails cut by the Apriori property.

    For a prefix ``q + [x]`` a tail item ``y`` can only extend to a frequent
    set if ``q + [y]`` is frequent.  The frequent children of each parent
    ``q`` form a table no larger than the level (broadcast after the count
    check); joining on the parent keeps exactly the frequent prefixes and
    lets every tail be intersected with its parent's children.
    """
    children = level.select(
        F.slice("prefix", 1, k - 1).alias("_parent"), F.element_at("prefix", -1).alias("_last")
    ).groupBy("_parent").agg(F.collect_list("_last").alias("_kids"))
    rows = extended.where(F.size("tail") > 0).withColumn("_parent", F.slice("prefix", 1, k - 1))
    return (
        rows.join(maybe_broadcast(children, n_level, broadcast_limit), "_parent")
        .where(F.array_contains(F.col("_kids"), F.element_at("prefix", -1)))
        .select("prefix", F.array_intersect("tail", "_kids").alias("tail"), "w")
        .where(F.size("tail") > 0)
    )


def mine(
    baskets: DataFrame,
    min_support: float,
    items: str = "items",
    max_len: int | None = None,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> MiningResult:
    """Mine every frequent itemset of ``baskets[items]`` (see the module notes).

    Baskets that hold an item more than once are an error.
    ``max_len`` stops the search after that many items per set (the result is
    then exactly the frequent sets of at most ``max_len`` items).
    """
    check_fraction("min_support", min_support)
    if max_len is not None and max_len < 1:
        raise ValueError("max_len must be positive")
    # The input is read by three passes (N, item counts, cut baskets): keep it.
    data = _non_null(baskets, items).persist(StorageLevel.MEMORY_AND_DISK)
    repeats = F.size(F.array_distinct("items")) < F.size("items")
    n, repeated = data.agg(F.count(F.lit(1)), F.count_if(repeats)).first()
    if repeated:
        data.unpersist()
        raise ValueError(f"{repeated} baskets hold an item more than once")
    min_count = min_count_for(min_support, n)
    threshold = max(min_count, 1)

    # Only the frequent items are kept; the long tail never leaves the
    # partial aggregation and the shuffle that finishes it.
    singles = cut_lineage(frequent_items(data, threshold))
    n_singles = singles.count()
    levels = [singles.select(F.array("item").alias("items"), "freq")]

    cached, previous = [], None
    if n_singles > 0 and (max_len is None or max_len > 1):
        reduced = cut_lineage(_reduce_baskets(data, singles, n_singles))
        projected = _first_level(reduced)
        k = 1
        while max_len is None or k < max_len:
            k += 1
            # Counting needs no tails, so it groups plain items instead of extended rows.
            level, n_level = materialize(
                projected.select("w", "prefix", F.explode("tail").alias("_next"))
                .groupBy("prefix", "_next")
                .agg(F.sum("w").alias("freq"))
                .where(F.col("freq") >= F.lit(threshold))
                .select(F.concat("prefix", F.array("_next")).alias("prefix"), "freq")
            )
            cached.append(level)
            # That job has put this level's projection in memory: the one before is no longer read.
            if previous is not None:
                previous.unpersist()
            previous = projected
            if n_level == 0:
                break
            levels.append(level.select(F.col("prefix").alias("items"), "freq"))
            projected = _next_projection(_extend(projected), level, n_level, k, broadcast_limit)
            if k % CHECKPOINT_EVERY == 0:
                projected = cut_lineage(projected)
            else:
                projected = projected.persist(StorageLevel.MEMORY_AND_DISK)

    itemsets = reduce(DataFrame.unionByName, levels)
    itemsets = cut_lineage(itemsets.select(F.col("items"), F.col("freq").cast("bigint").alias("freq")))
    for frame in [*cached, *([previous, projected] if previous is not None else [])]:
        frame.unpersist()
    data.unpersist()
    return MiningResult(itemsets, singles, n, float(min_support), min_count)


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.3, items: str = "items") -> DataFrame:
    """``items, freq`` of every frequent itemset (library default support 0.3)."""
    return mine(baskets, min_support, items).itemsets


def fpgrowth_itemsets(
    baskets: DataFrame, min_support: float, items: str = "items", num_partitions: int | None = None
) -> DataFrame:
    """The same itemsets from Spark ML's parallel FP-growth, items sorted ascending.

    Spark's ``FPGrowth`` builds one FP-tree per hash group of items inside a
    task; it is kept as a cross-check and for dense data with few items.
    """
    from pyspark.ml.fpm import FPGrowth

    check_fraction("min_support", min_support)
    fp = FPGrowth(itemsCol="items", minSupport=float(min_support), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(int(num_partitions))
    model = fp.fit(_non_null(baskets, items))
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))


def prune_baskets(baskets: DataFrame, ranks: DataFrame, id_col: str, items: str = "items") -> DataFrame:
    """Each basket reduced to its frequent items, most frequent first (ascending rank).

    ``ranks`` is the output of :func:`rank_items`.  Baskets left empty stay.  A
    few ranked items are inlined and baskets cut in place, without a shuffle;
    many are joined to the exploded baskets.
    """
    item_type = baskets.schema[items].dataType
    head = ranks.orderBy("rank").limit(INLINE_ITEMS_LIMIT + 1).collect()
    if len(head) <= INLINE_ITEMS_LIMIT:
        # The intersection keeps the order of its first array.
        ordered = F.lit([row["item"] for row in head]).cast(item_type)
        kept = F.array_intersect(ordered, F.col(items))
        return baskets.select(id_col, F.coalesce(kept, F.array().cast(item_type)).alias("items"))
    numbered = baskets.withColumn("_bid", F.monotonically_increasing_id()).select(
        "_bid", id_col, F.explode_outer(items).alias("item")
    )
    ranked = numbered.join(maybe_broadcast(ranks.select("item", "rank"), ranks.count()), "item", "left")
    # Items without a rank give null, which the set leaves out.
    entry = F.when(F.col("rank").isNotNull(), F.struct("rank", "item"))
    return ranked.groupBy("_bid", id_col).agg(
        F.transform(F.sort_array(F.collect_set(entry)), lambda s: s["item"]).alias("items")
    ).drop("_bid")


def itemset_length_profile(itemsets: DataFrame) -> DataFrame:
    """``k, itemsets, max_freq, min_freq`` per itemset length with at least one set."""
    return (
        itemsets.groupBy(F.size("items").cast("int").alias("k"))
        .agg(
            F.count(F.lit(1)).alias("itemsets"),
            F.max("freq").cast("bigint").alias("max_freq"),
            F.min("freq").cast("bigint").alias("min_freq"),
        )
    )


def report_order(itemsets: DataFrame, singles: DataFrame) -> DataFrame:
    """``itemsets`` plus ``ordered``: items from least to most frequent single item.

    Items with equal single-item counts run in descending item order.  The
    single-item counts are joined in (broadcast when their number is small)
    and each itemset's items are regrouped by the itemset, a unique key.
    """
    n_singles = singles.count()
    keyed = itemsets.withColumn("_key", F.col("items"))
    exploded = keyed.select("_key", F.explode("items").alias("item"))
    with_freq = exploded.join(
        maybe_broadcast(singles.select("item", F.col("freq").alias("_f")), n_singles), "item"
    )
    ordered = with_freq.groupBy("_key").agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct("_f", "item")),
                lambda l, r: F.when(l["_f"] < r["_f"], -1)
                .when(l["_f"] > r["_f"], 1)
                .when(l["item"] > r["item"], -1)
                .when(l["item"] < r["item"], 1)
                .otherwise(0),
            ),
            lambda s: s["item"],
        ).alias("ordered")
    )
    return keyed.join(ordered, "_key").drop("_key")
