"""Suggest items by random walks over items and the baskets that hold them.

A walk starts at an item of the basket at hand.  Each step either jumps back to
such an item or moves on: to a basket that holds the current item, then to an
item of that basket.  An item's score is its long-run share of the steps.

The score of a popular item is the mean, over the items a walk may start from,
of the score it has for walks from that item alone.  So there is one table to
compute, with a row per item and a column per popular item, and it serves every
basket.  It solves ``x = restart * e + (1 - restart) * P x``, where ``P x``
averages over an item's baskets the average over each basket's items.  ``P`` has
its eigenvalues between 0 and 1, so Chebyshev's recurrence halves the error in
each round, while walking step by step would take off a seventh.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import BROADCAST_ROW_LIMIT, CHECKPOINT_EVERY, cut_lineage, materialize, saved_table

# A score is settled once a further step would change it by less than this share.
SETTLED = 1e-5
# Scores are added as decimals: equal sets of items give equal sums in any order.
EXACT = "decimal(28,20)"


def walk_scores(
    baskets: DataFrame, basket_id: str, targets: Sequence, restart: float = 0.15, broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """``item, scores``: the share of steps that walks from each item spend on each of ``targets``.

    Items from which no walk reaches a target have the score 0 for it.  Baskets
    stay in their partitions: the values of the items that most baskets hold, as
    many as ``broadcast_limit`` allows, come to them in a broadcast, and only
    those of rarer items are shuffled.
    """
    listed = baskets.select(basket_id, F.explode("items").alias("item")).groupBy(basket_id).agg(F.collect_list("item").alias("items"))
    listed = saved_table(listed.select(F.monotonically_increasing_id().alias("basket"), "items"), "walk-baskets")
    held, _ = materialize(listed.repartition("basket"))
    each_item = held.select("basket", F.explode("items").alias("item"))
    names = [f"x{i}" for i in range(len(targets))]
    start = {x: F.when(F.col("item") == F.lit(t), restart).otherwise(0.0) for x, t in zip(names, targets)}

    # The first round's values, and before them zeros.
    middle, half_range = (1 + restart) / 2, (1 - restart) / 2
    now, _ = materialize(each_item.groupBy("item").agg(F.count(F.lit(1)).alias("n")).select(
        "item", "n", *((start[x] / middle).alias(x) for x in names), *(F.lit(0.0).alias(f"before_{x}") for x in names)
    ))
    common, all_common = _common_from(now, broadcast_limit // len(names))
    is_common = F.col("n") >= common
    if not all_common:
        rare = saved_table(each_item.join(now.where(~is_common).select("item"), "item"), "walk-rare-items")
    radius = (half_range / middle) ** 2
    weight = 1 / (1 - radius / 2)
    for number in count(1):
        sent = F.broadcast(now.where(is_common).select("item", *names))
        per_basket = each_item.join(sent, "item", "left").groupBy("basket").agg(
            F.collect_list("item").alias("items"), *(F.coalesce(F.sum(x), F.lit(0.0)).alias(x) for x in names)
        )
        if not all_common:
            added = rare.join(now.where(~is_common).select("item", *names), "item").groupBy("basket").agg(
                *(F.sum(x).alias(f"rare_{x}") for x in names)
            )
            per_basket = per_basket.join(added, "basket", "left").select(
                "items", *((F.col(x) + F.coalesce(f"rare_{x}", F.lit(0.0))).alias(x) for x in names)
            )
        moved = per_basket.select(F.explode("items").alias("item"), *((F.col(x) / F.size("items")).alias(x) for x in names))
        moved = moved.groupBy("item").agg(*(F.sum(x).alias(f"moved_{x}") for x in names))
        change = {x: start[x] + (1 - restart) * F.col(f"moved_{x}") / F.col("n") - F.col(x) for x in names}
        following = now.join(moved, "item").select(
            "item",
            "n",
            *((F.col(f"before_{x}") + weight * (change[x] / middle + F.col(x) - F.col(f"before_{x}"))).alias(x) for x in names),
            *(F.col(x).alias(f"before_{x}") for x in names),
            F.greatest(F.lit(False), *(F.abs(change[x]) > SETTLED * F.col(x) for x in names)).alias("unsettled"),
        )
        if number % CHECKPOINT_EVERY == 0:
            following = cut_lineage(following)
        previous, (now, _) = now, materialize(following)
        unsettled = now.where("unsettled").limit(1).count()
        previous.unpersist()
        if not unsettled:
            break
        weight = 1 / (1 - radius * weight / 4)
    result = saved_table(now.select("item", F.array(*names).alias("scores")), "walk-scores")
    now.unpersist()
    held.unpersist()
    return result


def _common_from(items: DataFrame, limit: int) -> tuple[int, bool]:
    """The least ``n`` that at most ``limit`` items reach, and whether all items do."""
    # One row for each different count, so their number grows with the root of the input at most.
    counts = items.groupBy("n").agg(F.count(F.lit(1)).alias("items")).orderBy(F.desc("n")).collect()
    least = counts[0]["n"] + 1 if counts else 0
    for n, n_items in counts:
        limit -= n_items
        if limit < 0:
            return least, False
        least = n
    return least, True


def walk_suggestions(baskets: DataFrame, basket_id: str, popular: Sequence, scores: DataFrame) -> DataFrame:
    """Hide each popular item of each basket and suggest the best-scored popular item the rest lacks.

    ``scores`` come from :func:`walk_scores` for ``popular``; items without
    scores play no part.  Returns ``basket_id, hidden, suggested, score``, the
    last two null where nothing is left to start from or no walk reaches a
    lacking item.
    """
    names = [f"x{i}" for i in range(len(popular))]
    numbered = F.array(*(F.struct(F.lit(p).alias("item"), F.lit(i).alias("place")) for i, p in enumerate(popular)))
    known = baskets.select(basket_id, F.explode("items").alias("item")).join(scores, "item")
    sums = known.groupBy(basket_id).agg(
        F.count(F.lit(1)).alias("n"),
        # Of the popular items alone: the list has at most one entry for each.
        F.collect_list(F.when(F.col("item").isin(list(popular)), F.struct("item", "scores"))).alias("held"),
        *(F.sum(F.col("scores")[i].cast(EXACT)).alias(x) for i, x in enumerate(names)),
    )
    trials = sums.select("*", F.explode("held").alias("out"))
    total = F.array(*names)
    rest = lambda place: (total[place] - F.col("out.scores")[place].cast(EXACT)).cast("double") / (F.col("n") - 1)
    lacking = F.filter(
        numbered,
        lambda p: (p["item"] == F.col("out.item")) | ~F.exists("held", lambda h: h["item"] == p["item"]),
    )
    scored = F.transform(lacking, lambda p: F.struct(rest(p["place"]).alias("score"), (-p["place"]).alias("place"), p["item"].alias("item")))
    best = F.when(F.col("n") > 1, F.array_max(F.filter(scored, lambda s: s["score"] > 0)))
    return trials.select(basket_id, F.col("out.item").alias("hidden"), best.alias("best")).select(
        basket_id, "hidden", F.col("best.item").alias("suggested"), F.col("best.score").alias("score")
    )
