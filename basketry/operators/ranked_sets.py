"""Item combinations picked by rank or by revenue instead of by a minimum support."""

from __future__ import annotations

import heapq

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.incremental import counted_extensions
from basketry.operators.mining import _first_level, _reduce_baskets, item_counts
from basketry.session import cut_lineage

# Items whose pairs are counted first, to learn how many baskets a top set needs.
FIRST_ITEMS = 64


def top_itemsets(baskets: DataFrame, k: int, items: str = "items") -> DataFrame:
    """The ``k`` sets of two or more items that most baskets hold.

    Returns ``position`` (from 0), ``items`` (ascending) and ``freq``.  Of equally
    frequent sets the shorter come first, then the smaller by their items.
    Null baskets don't count; baskets must not repeat an item.

    No support is given: it rises during the search.  The pairs of the most
    common items set a first bar, which tells whether rarer items can matter at
    all; after that, each level of larger sets can only raise it.
    """
    if k < 1:
        raise ValueError("k must be positive")
    data = baskets.where(F.col(items).isNotNull()).select(F.col(items).alias("items"))
    counts = item_counts(data).persist(StorageLevel.MEMORY_AND_DISK)
    # The counts of the best sets so far, the smallest first: k numbers at most.
    best: list[int] = []

    def raise_bar(sets: DataFrame) -> None:
        rows = sets.orderBy(F.desc("freq")).limit(k).select("freq").collect()
        best[:] = heapq.nlargest(k, [*best, *(r["freq"] for r in rows)])

    def bar() -> int:
        return best[-1] if len(best) == k else 1

    width, known = FIRST_ITEMS, counts.count()
    while True:
        common = counts.orderBy(F.desc("freq"), "item").limit(width).select("item")
        shapes = cut_lineage(_reduce_baskets(data, common, width))
        pairs = counted_extensions(_first_level(shapes), lambda level: level.withColumn("grows", F.lit(False)))
        best.clear()
        raise_bar(pairs)
        # A pair is no more frequent than either item.
        needed = counts.where(F.col("freq") >= bar()).count()
        if min(needed, known) <= width:
            break
        width = needed

    best.clear()

    def grows(level: DataFrame) -> DataFrame:
        level = level.persist(StorageLevel.MEMORY_AND_DISK)
        raise_bar(level)
        # Larger sets must beat the last place: at equal counts the shorter sets stay ahead.
        return level.withColumn("grows", F.col("freq") > (bar() if len(best) == k else 0))

    found = counted_extensions(_first_level(shapes), grows)
    counts.unpersist()
    order = [F.desc("freq"), F.size("items"), F.col("items")]
    top = found.select(F.col("prefix").alias("items"), "freq").orderBy(*order).limit(k)
    # k rows: one task can number them.
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).alias("position"), "items", "freq")


def high_value_sets(lines: DataFrame, min_share: float, basket: str, item: str, value: str) -> DataFrame:
    """Item sets that bring in at least ``min_share`` of all revenue when bought together.

    ``lines`` holds one row per sold line; null and negative values count as 0,
    lines without a basket or item not at all.  A set's revenue is that of its own
    items in the baskets that hold all of them.  Returns ``items`` (ascending),
    ``orders`` (those baskets) and ``revenue``, which is above 0.

    A set can bring in more than its subsets, so these can't rule it out.  What
    does is an upper bound: the revenue of a set together with all items that
    may still join it.  Baskets with equal items are added up first.
    """
    known = lines.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
    worth = F.greatest(F.coalesce(F.col(value).cast("double"), F.lit(0.0)), F.lit(0.0))
    per_item = known.groupBy(F.col(basket).alias("basket"), F.col(item).alias("item")).agg(F.sum(worth).alias("value"))
    per_basket = per_item.groupBy("basket").agg(F.sort_array(F.collect_list(F.struct("item", "value"))).alias("sold"))
    shapes = cut_lineage(
        per_basket.select(F.col("sold.item").alias("items"), F.posexplode("sold.value").alias("at", "value"))
        .groupBy("items", "at")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
        .groupBy("items", "orders")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda e: e["value"]).alias("values"))
    )
    total = shapes.agg(F.sum(F.aggregate("values", F.lit(0.0), lambda s, v: s + v))).first()[0] or 0.0
    limit = min_share * total

    def joined(prefix, spent):
        """Each item of the row that may join, with what is left behind it."""
        return F.inline(
            F.transform(
                F.sequence(F.lit(1), F.size("items")),
                lambda i: F.struct(
                    F.concat(prefix, F.array(F.element_at("items", i))).alias("prefix"),
                    (spent + F.element_at("values", i)).alias("spent"),
                    F.slice("items", i + 1, F.size("items")).alias("items"),
                    F.slice("values", i + 1, F.size("items")).alias("values"),
                ),
            )
        )

    item_type = shapes.schema["items"].dataType
    rows = shapes.where(F.size("items") > 0).select("orders", joined(F.array().cast(item_type), F.lit(0.0)))
    levels = []
    while True:
        rows = cut_lineage(rows)
        rest = F.aggregate("values", F.lit(0.0), lambda s, v: s + v)
        sets = cut_lineage(
            rows.groupBy("prefix").agg(
                F.sum("orders").alias("orders"), F.sum("spent").alias("revenue"), F.sum(F.col("spent") + rest).alias("most")
            )
        )
        levels.append(sets.where((F.col("revenue") >= limit) & (F.col("revenue") > 0)).select("prefix", "orders", "revenue"))
        # A hair below the limit, for sums that were added in another order.
        open_sets = sets.where((F.col("most") >= limit * (1 - 1e-9)) & (F.col("most") > 0)).select("prefix")
        rows = rows.where(F.size("items") > 0).join(open_sets, "prefix", "left_semi")
        if rows.isEmpty():
            break
        rows = rows.select("orders", joined(F.col("prefix"), F.col("spent")))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.withColumnRenamed("prefix", "items")
