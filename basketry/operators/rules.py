"""Single-consequent association rules from frequent itemsets.

A frequent itemset ``S`` of ``k >= 2`` items yields ``k`` candidates, one per
item ``y``: antecedent ``X = S - {y}``, consequent ``y``.  ``X`` is frequent
too (downward closure), so an equi-join of the candidates to the itemsets on
the sorted antecedent array gives ``freq(X)`` and the confidence
``freq(S) / freq(X)`` in double arithmetic, kept when ``>= min_confidence``.
The join key is an itemset: every key is unique on the itemset side and
appears at most once per frequent superset on the candidate side, so there
is no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import check_fraction
from basketry.operators.ordering import dense_position

RULE_COLUMNS = ["antecedent", "consequent", "confidence"]


def rule_candidates(itemsets: DataFrame) -> DataFrame:
    """``antecedent, consequent, freq`` for every one-consequent split of each set of 2+ items."""
    return (
        itemsets.where(F.size("items") > 1)
        .select("items", "freq", F.explode("items").alias("consequent"))
        .select(
            F.array_remove("items", F.col("consequent")).alias("antecedent"),
            "consequent",
            "freq",
        )
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """``antecedent, consequent, confidence`` of every rule with confidence >= the threshold."""
    check_fraction("min_confidence", min_confidence)
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_freq_x"))
    confidence = F.col("freq").cast("double") / F.col("_freq_x").cast("double")
    return (
        rule_candidates(itemsets)
        .join(antecedents, "antecedent")
        .select("antecedent", "consequent", confidence.alias("confidence"))
        .where(F.col("confidence") >= F.lit(float(min_confidence)))
    )


def filter_rules(rules: DataFrame, min_confidence: float, max_antecedent: int | None = None) -> DataFrame:
    """Rules with confidence >= ``min_confidence`` and, if given, fewer than ``max_antecedent`` items."""
    check_fraction("min_confidence", min_confidence)
    kept = rules.where(F.col("confidence") >= F.lit(float(min_confidence)))
    if max_antecedent is not None:
        kept = kept.where(F.size("antecedent") < F.lit(int(max_antecedent)))
    return kept


def validate_rules(rules: DataFrame) -> DataFrame:
    """``rules`` unchanged, failing the job if an antecedent holds its consequent or is empty."""
    bad = F.array_contains("antecedent", F.col("consequent")) | (F.size("antecedent") < 1)
    failure = F.raise_error(F.lit("invalid rule: antecedent holds its consequent or is empty"))
    return rules.where(F.when(bad, failure).otherwise(F.lit(True)))


def sort_rules(rules: DataFrame) -> DataFrame:
    """Rules with ``position``: descending confidence, then consequent as text ascending."""
    return dense_position(
        rules, [F.col("confidence").desc(), F.col("consequent").cast("string").asc()], name="position"
    )
