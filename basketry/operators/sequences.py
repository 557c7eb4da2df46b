"""Frequent sequences: what is bought later rather than together."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import check_fraction

# No cap on the items of a pattern.
ANY_LENGTH = 2**31 - 1


def histories(purchases: DataFrame, owner: str, time: str, item: str) -> DataFrame:
    """``owner, history``: the distinct items of each point in time, in order of time.

    ``purchases`` holds one row per item; rows with a null in any of the three
    columns add nothing.
    """
    known = purchases.select(owner, time, item).where(
        F.col(owner).isNotNull() & F.col(time).isNotNull() & F.col(item).isNotNull()
    )
    sets = known.groupBy(owner, time).agg(F.sort_array(F.collect_set(item)).alias("items"))
    in_order = F.sort_array(F.collect_list(F.struct(time, "items")))
    return sets.groupBy(owner).agg(F.transform(in_order, lambda s: s["items"]).alias("history"))


def frequent_sequences(owned: DataFrame, min_support: float, history: str = "history") -> DataFrame:
    """``pattern, freq``: every sequence of item sets that enough histories follow.

    A history follows a pattern when each set of the pattern lies within the
    items of some point in time, strictly later for each next set.  At least
    ``ceil(min_support * n)`` of the ``n`` histories must follow it; each counts
    once.
    """
    span = PrefixSpan(minSupport=check_fraction("min_support", min_support), maxPatternLength=ANY_LENGTH, sequenceCol=history)
    found = span.findFrequentSequentialPatterns(owned)
    return found.select(F.transform("sequence", lambda s: F.sort_array(s)).alias("pattern"), "freq")
