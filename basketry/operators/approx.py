"""Approximate answers with stated error bounds, for very large inputs.

* :func:`approx_frequent_items` - frequent items in bounded memory.  Every
  partition keeps a Misra-Gries summary, updated batch by batch inside
  ``mapInPandas`` (Arrow batches, NumPy counting).  With ``k`` counters the
  summaries together undercount an item by at most ``occurrences / (k + 1)``,
  where occurrences are counted over all items of all baskets.  With ``k =
  ceil(occurrences / min_count)`` that is less than ``min_count``, so every
  frequent item stays in some summary.  A second pass counts just these
  candidates, so the reported counts are exact.
* :func:`sampled_frequent_itemsets` - itemsets mined from a Bernoulli sample
  whose size follows from a Chernoff bound, so that every itemset with share
  at least ``slack * s`` is reported, none below ``s / slack`` is, and
  supports are within 10% (with probability ``1 - delta``).  When the bound
  asks for at least all the baskets, the whole input is mined exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import check_fraction, min_count_for, mine


def _misra_gries(counters: int):
    import numpy as np
    import pandas as pd

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            arrays = [a for a in batch["items"] if a is not None and len(a)]
            if not arrays:
                continue
            values, counts = np.unique(np.concatenate(arrays), return_counts=True)
            summary = summary.add(pd.Series(counts, index=values), fill_value=0)
            if len(summary) > counters:
                cut = np.partition(summary.to_numpy(), len(summary) - counters - 1)[len(summary) - counters - 1]
                summary = summary - cut
                summary = summary[summary > 0]
        if len(summary):
            yield pd.DataFrame({"item": summary.index.to_numpy(), "freq": summary.to_numpy().astype("int64")})

    return summarize


def approx_frequent_items(baskets: DataFrame, min_support: float, error: float = 0.001,
                          items: str = "items") -> DataFrame:
    """``item, freq``: all items of at least ``min_count`` baskets, none below ``min_count - error * N``.

    Memory per task is bounded by the summary; an ``error`` above the minimum
    support would ask for items that no bounded summary can hold.
    """
    check_fraction("min_support", min_support)
    if not 0 < error < 1:
        raise ValueError("error must lie in (0, 1)")
    data = baskets.select(F.col(items).alias("items")).where(F.col("items").isNotNull())
    n, occurrences = data.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("items")), F.lit(0))).first()
    least = max(min_count_for(min_support, n) - error * n, 1.0)
    counters = max(int(math.ceil(occurrences / least)), 1)
    item_type = data.schema["items"].dataType.elementType.simpleString()
    candidates = (
        data.mapInPandas(_misra_gries(counters), f"item {item_type}, freq bigint")
        .select("item")
        .distinct()
    )
    counted = data.select(F.explode("items").alias("item")).join(candidates, "item", "left_semi")
    return counted.groupBy("item").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= F.lit(least))


def sample_size(min_support: float, slack: float = 1.1, delta: float = 0.05, candidates: float = 1e6) -> int:
    """Baskets to sample so that shares at or above ``min_support / slack`` are
    estimated within relative error ``(slack - 1) / (slack + 1)`` for up to
    ``candidates`` itemsets at once, with probability ``1 - delta``."""
    eps = (slack - 1.0) / (slack + 1.0)
    p_min = min_support / slack
    return int(math.ceil(3.0 * math.log(2.0 * candidates / delta) / (p_min * eps * eps)))


def sampled_frequent_itemsets(baskets: DataFrame, min_support: float, slack: float = 1.1,
                              delta: float = 0.05, seed: int | None = None, items: str = "items") -> DataFrame:
    """``items, support``: itemsets whose sampled share reaches ``min_support``."""
    check_fraction("min_support", min_support)
    data = baskets.select(F.col(items).alias("items")).where(F.col("items").isNotNull())
    n = data.count()
    fraction = sample_size(min_support, slack, delta) / max(n, 1)
    sample = data if fraction >= 1.0 else data.sample(False, fraction, seed)
    result = mine(sample, min_support)
    return result.itemsets.select("items", (F.col("freq") / F.lit(float(max(result.n, 1)))).alias("support"))
