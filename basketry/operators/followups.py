"""What is bought within some days of something else, by a window over each customer's days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import saved_table

# Tasks hold about so many purchases at once, however many there are in all.
TASK_ROWS = 500_000


def followed_within(
    purchases: DataFrame, days: int, who: str, order: str, date: str, item: str = "item"
) -> DataFrame:
    """How often a purchase of one item is followed by another within ``days``.

    A purchase is one ``order`` of one item, however many rows name it.  It is
    followed by an item that the same customer (``who``) orders 1 to ``days``
    calendar days later; the same item again counts too.  Returns one row per
    pair that occurs: ``item``, ``later_item``, ``purchases`` (all of ``item``)
    and ``followed`` (those followed by ``later_item``).  Rows with a null in
    any of the columns add nothing.

    A customer's purchases are first counted by day and item, so that what the
    window brings together grows with the calendar, not with the orders.
    """
    if days < 1:
        raise ValueError("days must be positive")
    day = F.unix_date(F.col(date).cast("date"))
    known = purchases.select(F.col(who).alias("who"), F.col(order).alias("order"), day.alias("day"), F.col(item).alias("item"))
    known = saved_table(known.na.drop(), "purchases")
    tasks = max(known.sparkSession.sparkContext.defaultParallelism, known.count() // TASK_ROWS + 1)
    orders = known.repartition(tasks, "who", "order").distinct()
    by_item = orders.repartition(tasks, "who", "day", "item").groupBy("who", "day", "item").agg(F.count(F.lit(1)).alias("orders"))
    by_day = by_item.repartition(tasks, "who").groupBy("who", "day").agg(F.collect_list(F.struct("item", "orders")).alias("bought"))
    next_days = Window.partitionBy("who").orderBy("day").rangeBetween(1, days)
    later = F.array_distinct(F.flatten(F.collect_list("bought.item").over(next_days)))
    # A null among the later items stands for the purchase itself.
    counted = (
        by_day.select("bought", F.array_append(later, F.lit(None)).alias("later"))
        .select("later", F.explode("bought").alias("bought"))
        .select("bought.item", "bought.orders", F.explode("later").alias("later_item"))
        .groupBy("item", "later_item").agg(F.sum("orders").alias("followed"))
    )
    own = F.max(F.when(F.col("later_item").isNull(), F.col("followed"))).over(Window.partitionBy("item"))
    return (
        counted.withColumn("purchases", own)
        .where(F.col("later_item").isNotNull())
        .select("item", "later_item", "purchases", "followed")
    )
