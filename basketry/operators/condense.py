"""Drop itemsets and rules that others make redundant, without losing an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.recommend import match_rules


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """``items, freq, maximal`` of the sets that no larger frequent set repeats with the same count.

    ``itemsets`` holds every frequent set.  Counts never grow with a set, so
    supersets of one more item decide: each set reports its count to the sets
    that lack one of its items.
    """
    larger = (
        itemsets.where(F.size("items") > 1)
        .select("freq", "items", F.explode("items").alias("left_out"))
        .groupBy(F.array_remove("items", F.col("left_out")).alias("items"))
        .agg(F.max("freq").alias("_above"))
    )
    return (
        itemsets.join(larger, "items", "left")
        .where(F.col("_above").isNull() | (F.col("_above") < F.col("freq")))
        .select("items", "freq", F.col("_above").isNull().alias("maximal"))
    )


def essential_rules(rules: DataFrame) -> DataFrame:
    """``rules`` without those that a shorter rule makes redundant.

    A rule is redundant when another has the same consequent, fewer of the same
    antecedent items and at least its confidence.  The shorter rules are found
    by matching the rules against the antecedents, as against users.
    """
    antecedents = rules.select(F.col("antecedent").alias("whole")).distinct()
    shorter = match_rules(antecedents, rules, "whole", "whole").where(F.size("antecedent") < F.size("whole"))
    best = shorter.groupBy(F.col("whole").alias("antecedent"), "consequent").agg(F.max("confidence").alias("_best"))
    return (
        rules.join(best, ["antecedent", "consequent"], "left")
        .where(F.col("_best").isNull() | (F.col("_best") < F.col("confidence")))
        .select("antecedent", "consequent", "confidence")
    )
