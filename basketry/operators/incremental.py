"""Keep frequent itemsets current as baskets are added, without mining all of them again.

Besides the frequent sets, the border is kept: sets that are not frequent though
all their subsets are.  Both have exact counts, so new baskets alone tell which
sets are frequent now:

1. The new baskets are counted for every kept set, and for those of the border
   that had no basket so far.
2. A border set that crosses the threshold opens up larger sets which nobody
   counted yet.  Only these are counted over all baskets, old ones included:
   each larger set holds a set that has just crossed, so the search starts from
   the baskets that hold one.  Most additions cross nothing and read no old basket.

With no kept sets, every frequent item has just crossed, and the second step is
an ordinary level-wise search over all baskets.

Steps in between are written as tables.  Most are small, and a table is read back
in as few tasks as its size needs, while a cached one keeps all shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import _extend, _first_level, _reduce_baskets
from basketry.session import maybe_broadcast, saved_table


def _without_each(items: str) -> Column:
    """All subsets of ``items`` that lack one of them."""
    return F.transform(items, lambda item: F.array_remove(F.col(items), item))


def closed_below(sets: DataFrame, frequent: DataFrame) -> DataFrame:
    """The rows of ``sets`` whose subsets, each lacking one item, are all in ``frequent``."""
    whole = (
        sets.select("items", F.explode(_without_each("items")).alias("_subset"))
        .join(frequent.select(F.col("items").alias("_subset")), "_subset", "left_semi")
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("_found"))
        .where(F.col("_found") == F.size("items"))
    )
    return sets.join(whole, "items", "left_semi")


def counted_extensions(rows: DataFrame, grows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``prefix, freq``: the prefixes of ``rows`` extended by items of their tails, level by level.

    ``rows`` holds ``prefix, tail, w`` as in :mod:`basketry.operators.mining`.
    ``grows`` adds a boolean column ``grows`` to the counts of a level; only
    prefixes for which it is true are extended further.
    """
    levels = []
    while True:
        counts = rows.select("w", "prefix", F.explode("tail").alias("_next")).groupBy("prefix", "_next").agg(F.sum("w").alias("freq"))
        level = saved_table(grows(counts.select(F.concat("prefix", F.array("_next")).alias("prefix"), "freq")), "level")
        levels.append(level)
        n_growing = level.agg(F.count_if("grows")).first()[0]
        if not n_growing:
            break
        parent = F.slice("prefix", F.lit(1), F.size("prefix") - 1)
        siblings = (
            level.where("grows")
            .groupBy(parent.alias("_parent"))
            .agg(F.collect_list(F.element_at("prefix", -1)).alias("_siblings"))
        )
        rows = saved_table(
            _extend(rows)
            .where(F.size("tail") > 0)
            .withColumn("_parent", parent)
            .join(maybe_broadcast(siblings, n_growing), "_parent")
            .where(F.array_contains("_siblings", F.element_at("prefix", -1)))
            .select("prefix", F.array_intersect("tail", "_siblings").alias("tail"), "w")
            .where(F.size("tail") > 0),
            "extended",
        )
    return reduce(DataFrame.unionByName, levels).select("prefix", "freq")


def _rows_from(shapes: DataFrame, starts: DataFrame, n_starts: int) -> DataFrame:
    """``prefix, tail, w``: baskets that hold a set of ``starts``, with their other items as the tail.

    A larger set that holds several starts must not come up for each.  So the
    single items among them take precedence, in ascending order: no tail
    holds one that comes before its own start.
    """
    firsts = starts.select("items", F.col("items")[0].alias("_item"))
    singles = starts.agg(F.collect_set(F.when(F.size("items") == 1, F.col("items")[0]))).scalar()
    rows = (
        shapes.select(F.col("items").alias("_basket"), "w", F.explode("items").alias("_item"))
        .join(maybe_broadcast(firsts, n_starts), "_item")
        .where(F.size(F.array_intersect("_basket", "items")) == F.size("items"))
        .withColumn("_singles", singles)
    )
    before = F.when(F.size("items") == 1, F.filter("_singles", lambda s: s < F.col("_item"))).otherwise(F.col("_singles"))
    tail = F.array_except(F.array_except("_basket", "items"), before)
    return rows.select(F.col("items").alias("prefix"), tail.alias("tail"), "w").where(F.size("tail") > 0)


def updated_itemsets(
    kept: DataFrame, added: DataFrame, baskets: DataFrame, item_counts: DataFrame, min_count: int
) -> DataFrame:
    """Frequent itemsets and their border after ``added`` has joined the baskets.

    ``kept`` is the result before (``items`` ascending, ``freq``, ``frequent``;
    no rows at first), ``baskets`` holds all baskets, ``added`` included, and
    ``item_counts`` the baskets of every item in them (``item, freq``).  Returns the
    same columns as ``kept``; rows that are ``frequent`` are held by at least
    ``min_count`` baskets.  Baskets must not repeat an item.
    """
    threshold = max(int(min_count), 1)
    old = saved_table(kept.where("frequent").select("items"), "old-sets")
    old_singles = old.where(F.size("items") == 1).select(F.col("items")[0].alias("item"))
    singles = saved_table(item_counts.where(F.col("freq") >= threshold).select("item", "freq"), "single-items")
    known = kept.where(F.size("items") > 1).select("items", "freq")
    n_old, n_old_singles, n_singles = old.count(), old_singles.count(), singles.count()
    if n_old_singles:
        still_known = maybe_broadcast(old.select(F.col("items").alias("prefix"), F.lit(True).alias("_old")), n_old)
        in_added = counted_extensions(
            _first_level(_reduce_baskets(added, old_singles, n_old_singles)),
            lambda counts: counts.join(still_known, "prefix", "left").select(
                "prefix", "freq", F.coalesce("_old", F.lit(False)).alias("grows")
            ),
        ).select(F.col("prefix").alias("items"), "freq")
        # A set without a count had no basket so far, if all its subsets were frequent.
        unseen = closed_below(in_added.join(known, "items", "left_anti"), old)
        more = in_added.join(known, "items", "left_semi").unionByName(unseen)
        known = saved_table(known.unionByName(more).groupBy("items").agg(F.sum("freq").alias("freq")), "known-sets")
    single_sets = singles.select(F.array("item").alias("items"), "freq")
    now = single_sets.unionByName(known)
    crossed = saved_table(now.where(F.col("freq") >= threshold).select("items").join(old, "items", "left_anti"), "crossed-sets")
    n_crossed = crossed.count()
    if n_crossed:
        shapes = saved_table(_reduce_baskets(baskets, singles, n_singles), "basket-shapes")
        opened = counted_extensions(
            _rows_from(shapes, crossed, n_crossed), lambda counts: counts.withColumn("grows", F.col("freq") >= threshold)
        )
        now = now.unionByName(opened.select(F.sort_array("prefix").alias("items"), "freq").distinct())
    frequent = saved_table(now.where(F.col("freq") >= threshold), "frequent-sets")
    border = closed_below(now.where((F.col("freq") < threshold) & (F.size("items") > 1)), frequent)
    return frequent.withColumn("frequent", F.lit(True)).unionByName(border.withColumn("frequent", F.lit(False)))
