"""Judge rules: what thresholds give, how rules fare over time and on later baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import mine, min_count_for
from basketry.operators.recommend import RuleIndex, match_rules
from basketry.operators.rules import association_rules
from basketry.session import cut_lineage


def threshold_sweep(
    baskets: DataFrame, users: DataFrame, user_id: str, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Itemsets, rules and served users for each pair of support and confidence.

    Mines, derives and matches once, at the lowest thresholds.  A user is
    served at a support if the best confidence among the rules of that support
    that apply to them reaches the threshold.
    """
    result = mine(baskets, min(supports))
    rules = association_rules(result.itemsets, min(confidences))
    whole = F.sort_array(F.concat("antecedent", F.array("consequent")))
    rules = cut_lineage(rules.withColumn("items", whole).join(result.itemsets, "items").drop("items"))
    counts = [min_count_for(s, result.n) for s in supports]

    sets = result.itemsets.agg(*(F.count_if(F.col("freq") >= c) for c in counts)).first()
    pairs = [(i, c) for i in range(len(supports)) for c in confidences]
    kept = rules.agg(*(F.count_if((F.col("freq") >= counts[i]) & (F.col("confidence") >= c)) for i, c in pairs)).first()
    applied = match_rules(users, rules, user_id).join(rules.drop("confidence"), ["antecedent", "consequent"])
    best = applied.groupBy(user_id).agg(
        *(F.max(F.when(F.col("freq") >= c, F.col("confidence"))).alias(f"_best_{i}") for i, c in enumerate(counts))
    )
    served = best.agg(*(F.count_if(F.col(f"_best_{i}") >= c) for i, c in pairs)).first()
    rows = [
        (float(supports[i]), float(c), counts[i], sets[i], n_rules, n_users)
        for (i, c), n_rules, n_users in zip(pairs, kept, served)
    ]
    return baskets.sparkSession.createDataFrame(
        rows, "min_support double, min_confidence double, min_count long, itemsets long, rules long, users long"
    )


def rules_by_period(baskets: DataFrame, rules: DataFrame, basket_id: str, period: str) -> DataFrame:
    """Confidence and lift of every rule in every period that has baskets.

    Returns ``antecedent, consequent``, the period, ``baskets`` (those holding
    the antecedent), ``confidence`` and ``lift``; shares of nothing are null.
    Baskets without a period are left out.
    """
    dated = cut_lineage(baskets.where(F.col(period).isNotNull()).select(F.struct(basket_id, period).alias("id"), "items"))
    index = RuleIndex(rules)
    when = F.col(f"id.{period}").alias(period)
    totals = dated.groupBy(when).agg(F.count(F.lit(1)).alias("_all"))
    holding = dated.select(when, F.explode("items").alias("consequent")).groupBy(period, "consequent").agg(
        F.count(F.lit(1)).alias("_holding")
    )
    counts = index.matched(
        index.held(dated, "id"),
        "id",
        lambda found: found.join(index.rules, found.prefix == index.rules.antecedent)
        .groupBy("antecedent", "consequent", when)
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.count_if(F.array_contains(F.col("_held"), F.col("consequent"))).alias("_both"),
        ),
    )
    # One entry per period of the calendar, so the list fits into each rule's row.
    period_type = baskets.schema[period].dataType.simpleString()
    listed = F.array(*(F.struct(F.lit(p), F.lit(n)) for p, n in totals.collect()))
    listed = listed.cast(f"array<struct<{period}:{period_type},_all:bigint>>")
    every = rules.select("antecedent", "consequent", F.inline(listed))
    confidence = F.try_divide(F.col("_both").cast("double"), F.col("baskets"))
    return (
        every.join(counts, ["antecedent", "consequent", period], "left")
        .join(holding, [period, "consequent"], "left")
        .select(
            "antecedent",
            "consequent",
            period,
            F.coalesce("baskets", F.lit(0)).alias("baskets"),
            confidence.alias("confidence"),
            (confidence / (F.col("_holding") / F.col("_all"))).alias("lift"),
        )
    )


def backtest(training: DataFrame, test: DataFrame, basket_id: str, min_support: float, min_confidence: float) -> DataFrame:
    """Hide each item of each test basket and see whether the training baskets' rules suggest it.

    Returns per ``item`` of the test baskets: ``trials``, ``suggested`` (trials
    with any suggestion) and ``hits`` (trials that suggest the hidden item).
    Only items that some rule names change a suggestion when hidden; one trial
    per basket, with a null, stands for hiding any of the others.
    """
    index = RuleIndex(association_rules(mine(training, min_support).itemsets, min_confidence))
    held = cut_lineage(index.held(test, basket_id))
    hidden = held.select(basket_id, "_held", F.explode("_held").alias("hidden"))
    none = F.lit(None).cast(index.item_type).alias("hidden")
    trials = held.select(F.struct(basket_id, none).alias("trial"), "_held").unionByName(
        hidden.select(F.struct(basket_id, "hidden").alias("trial"), F.array_remove("_held", F.col("hidden")).alias("_held"))
    )
    best = index.best_of_held(trials.where(F.size("_held") > 0), "trial").select(
        F.col(f"trial.{basket_id}").alias("_basket"), F.col("trial.hidden").alias("_hidden"), F.col("item").alias("_found")
    )
    rows = test.join(held, basket_id, "left").select(basket_id, "_held", F.explode("items").alias("item"))
    named = F.when(F.array_contains("_held", F.col("item")), F.col("item"))
    rows = rows.select(basket_id, "item", named.alias("hidden"))
    same_trial = (F.col(basket_id) == F.col("_basket")) & F.col("hidden").eqNullSafe(F.col("_hidden"))
    return rows.join(best, same_trial, "left").groupBy("item").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count("_found").alias("suggested"),
        F.count_if(F.col("_found") == F.col("item")).alias("hits"),
    )
