"""Pick the few rules that together serve every user some rule can serve."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ordering import dense_position
from basketry.operators.recommend import RuleIndex
from basketry.session import CHECKPOINT_EVERY, cut_lineage, materialize, maybe_broadcast


def rule_shortlist(users: DataFrame, rules: DataFrame, user_id: str, items: str = "items") -> DataFrame:
    """``position, antecedent, consequent, confidence, users``: rules in the order they are picked.

    Each pick is the rule that serves most users whom no earlier pick serves;
    ``users`` counts these.  Ties go to the higher confidence, then to the
    consequent with the smaller text, then to the smaller antecedent.

    Users who hold the same of the rules' items are alike to every rule, so
    they are merged to one row with a count.  That row lists the rules serving
    it; a pick removes the rows it serves, so each round reads fewer.
    """
    index = RuleIndex(rules)
    order = [F.col("confidence").desc(), F.col("consequent").cast("string"), F.col("antecedent")]
    ranked = cut_lineage(dense_position(index.rules, order, name="rank"))
    alike = index.held(users, user_id, items).groupBy("_held").agg(F.count(F.lit(1)).alias("n"))
    alike = cut_lineage(alike.select(F.struct(F.monotonically_increasing_id().alias("id"), "n").alias("group"), "_held"))
    served = index.matched(
        alike,
        "group",
        lambda found: found.join(maybe_broadcast(ranked, index.n_rules), found.prefix == ranked.antecedent)
        .where(~F.array_contains(F.col("_held"), F.col("consequent")))
        .groupBy("group")
        .agg(F.collect_list("rank").alias("ranks")),
    )
    left, _ = materialize(served.select("group.n", "ranks"))
    picks: list[tuple[int, int, int]] = []
    for position in count():
        gains = left.select("n", F.explode("ranks").alias("rank")).groupBy("rank").agg(F.sum("n").alias("users"))
        best = gains.agg(F.max(F.struct("users", (-F.col("rank")).alias("rank"))).alias("best")).first()["best"]
        if best is None:
            break
        picks.append((position, -best["rank"], best["users"]))
        rest = left.where(~F.array_contains("ranks", F.lit(-best["rank"])))
        if (position + 1) % CHECKPOINT_EVERY == 0:
            rest = cut_lineage(rest)
        before, (left, _) = left, materialize(rest)
        before.unpersist()
    left.unpersist()
    picked = users.sparkSession.createDataFrame(picks, "position int, rank long, users long")
    return picked.join(ranked, "rank").select("position", "antecedent", "consequent", "confidence", "users")
