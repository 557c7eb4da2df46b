"""Rule matching and top-1 recommendation without a users x rules product.

A rule ``X => y`` applies to a user who holds every item of ``X`` and lacks
``y``.  The user's recommendation is the consequent of the applicable rule
with the highest confidence; among equal confidences the consequent whose
text (decimal text for numbers) is smallest wins, so 10 beats 2 and 9.
Antecedent length plays no part.  Users with no applicable rule get NULL.

Plan:

1. Users are cut to the *rule vocabulary* (every item of every rule; each is
   a frequent item, so the set is small: after a size check it is inlined and
   intersected in place, else joined).
2. The antecedents form a prefix tree: every sorted antecedent contributes
   its prefixes.  Level ``k`` holds ``(user, prefix, tail)`` rows for the
   ``k``-item prefixes the user holds, ``tail`` being the user's items after
   the prefix.  Level ``k+1`` extends each prefix by each tail item inside
   the row and keeps the rows whose prefix is in the tree (a broadcast
   semi-join).  So a user only ever meets the antecedents they hold; no
   candidate pair is generated only to be thrown away.  Levels are persisted,
   with a reliable checkpoint every few levels and for what the matches give.
3. Rows whose prefix is a whole antecedent are matches.  For the top-1 every
   distinct (confidence, consequent) has a dense preference rank (highest
   confidence, then smallest consequent text); the rules of one antecedent
   come as a list ordered by rank, and the first whose consequent the user
   lacks is that antecedent's candidate.  A hash-aggregated ``min`` of the
   rank per user picks the winner with partial aggregation, a small
   broadcast maps the rank back to its consequent, and a left join keeps
   every user.  Users who hold the same rule items are matched as one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from basketry.operators.mining import INLINE_ITEMS_LIMIT
from basketry.operators.ordering import dense_position
from basketry.session import (
    BROADCAST_ROW_LIMIT,
    CHECKPOINT_EVERY,
    cut_lineage,
    fresh_dir,
    materialize,
    maybe_broadcast,
)


def _split_at_each(arr: str):
    """``(prefix, tail)`` structs: each item of the array with the items after it."""
    return F.transform(
        F.sequence(F.lit(1), F.size(arr)),
        lambda i: F.struct(
            F.array(F.element_at(arr, i)).alias("prefix"), F.slice(arr, i + 1, F.size(arr) - i).alias("tail")
        ),
    )


def _extend_prefix():
    return F.transform(
        F.sequence(F.lit(1), F.size("tail")),
        lambda i: F.struct(
            F.concat("prefix", F.array(F.element_at("tail", i))).alias("prefix"),
            F.slice("tail", i + 1, F.size("tail") - i).alias("tail"),
        ),
    )


class RuleIndex:
    """Rules prepared once for matching against any number of user tables.

    The prepared tables are written to the shared checkpoint folder; nothing
    stays cached.  Whether one may be broadcast follows from the number of
    rules and of their antecedents' items, which bound its rows.
    """

    def __init__(self, rules: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT):
        self.item_type = rules.schema["consequent"].dataType
        self.broadcast_limit = broadcast_limit
        self.rules = cut_lineage(
            rules.select("antecedent", "consequent", "confidence").where(F.size("antecedent") > 0)
        )
        sizes = F.size("antecedent")
        self.n_rules, self.max_len, self.n_entries = (
            int(value or 0) for value in self.rules.agg(F.count(F.lit(1)), F.max(sizes), F.sum(sizes)).first()
        )
        self.vocabulary = self.rules.select(
            F.explode(F.concat("antecedent", F.array("consequent"))).alias("item")
        ).distinct()
        self.prefixes = cut_lineage(
            self.rules.select(
                F.explode(
                    F.transform(F.sequence(F.lit(1), F.size("antecedent")), lambda i: F.slice("antecedent", 1, i))
                ).alias("prefix")
            ).distinct()
        )
        # Every distinct (confidence, consequent) gets a dense preference rank:
        # highest confidence first, then smallest consequent text.  The
        # per-user winner is then a hash-aggregated min over a BIGINT.
        self.preferences = dense_position(
            self.rules.select("confidence", "consequent").distinct(),
            [F.col("confidence").desc(), F.col("consequent").cast("string").asc()],
            name="pref",
        )
        ranked_rules = self.rules.join(
            maybe_broadcast(self.preferences, self.n_rules, broadcast_limit), ["confidence", "consequent"]
        )
        self.ranked = cut_lineage(
            ranked_rules.groupBy("antecedent").agg(
                F.sort_array(F.collect_list(F.struct("pref", "consequent"))).alias("_ranked")
            )
        )

    def held(self, users: DataFrame, user_id: str, items: str = "items") -> DataFrame:
        """``user_id, _held``: each user's items that occur in some rule (users with none drop out).

        A small vocabulary (checked count) is inlined and intersected in place;
        a large one is joined to the exploded user items.
        """
        vocabulary = [row["item"] for row in self.vocabulary.limit(INLINE_ITEMS_LIMIT + 1).collect()]
        if len(vocabulary) <= INLINE_ITEMS_LIMIT:
            cut = F.sort_array(F.array_intersect(items, F.lit(vocabulary).cast(ArrayType(self.item_type))))
            return users.select(user_id, cut.alias("_held")).where(F.size("_held") > 0)
        held = users.select(user_id, F.explode(items).alias("item")).join(
            maybe_broadcast(self.vocabulary, self.n_entries + self.n_rules, self.broadcast_limit), "item"
        )
        return held.groupBy(user_id).agg(F.sort_array(F.collect_set("item")).alias("_held"))

    def matched(self, held: DataFrame, user_id: str, conclude: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``conclude`` of the rows ``user_id, _held, prefix``: every antecedent prefix each user holds.

        Only what ``conclude`` returns is written; the wide rows that carry the
        user's items are released once it is.
        """
        tree = maybe_broadcast(self.prefixes, self.n_entries, self.broadcast_limit)
        rows = held.select(user_id, "_held", F.inline(_split_at_each("_held")))
        rows, n_rows = materialize(rows.join(tree, "prefix", "left_semi"))
        found = [rows]
        for depth in range(2, self.max_len + 1):
            if n_rows == 0:
                break
            grown = rows.where(F.size("tail") > 0).select(user_id, "_held", F.inline(_extend_prefix()))
            grown = grown.join(tree, "prefix", "left_semi")
            if depth % CHECKPOINT_EVERY == 0:
                grown = cut_lineage(grown)
            rows, n_rows = materialize(grown)
            found.append(rows)
        result = cut_lineage(conclude(reduce(DataFrame.unionByName, found).select(user_id, "_held", "prefix")))
        for frame in found:
            frame.unpersist()
        return result

    def pairs_of_held(self, held: DataFrame, user_id: str) -> DataFrame:
        """``user_id, antecedent, consequent, confidence`` for every applicable pair."""
        rules = maybe_broadcast(self.rules, self.n_rules, self.broadcast_limit)
        return self.matched(
            held,
            user_id,
            lambda found: found.join(rules, found.prefix == rules.antecedent)
            .where(~F.array_contains(F.col("_held"), F.col("consequent")))
            .select(user_id, "antecedent", "consequent", "confidence"),
        )

    def best_of_held(self, held: DataFrame, user_id: str) -> DataFrame:
        """``user_id, item``: the winning consequent per user with at least one applicable rule.

        Users with the same items share their winner, so rules are matched once
        per distinct set.
        """
        sets = cut_lineage(held.select("_held").distinct().select(F.monotonically_increasing_id().alias("_set"), "_held"))
        ranked = maybe_broadcast(self.ranked, self.n_rules, self.broadcast_limit)
        first_allowed = F.try_element_at(
            F.filter("_ranked", lambda r: ~F.array_contains(F.col("_held"), r["consequent"])), F.lit(1)
        )
        winners = self.matched(
            sets,
            "_set",
            lambda found: found.join(ranked, found.prefix == ranked.antecedent)
            .select("_set", first_allowed["pref"].alias("pref"))
            .where(F.col("pref").isNotNull())
            .groupBy("_set")
            .agg(F.min("pref").alias("pref")),
        )
        served = sets.join(winners, "_set").select("_held", "pref")
        best = held.join(served, "_held").groupBy(user_id).agg(F.min("pref").alias("pref"))
        names = maybe_broadcast(self.preferences.select("pref", "consequent"), self.n_rules, self.broadcast_limit)
        return best.join(names, "pref").select(user_id, F.col("consequent").alias("item"))

    def recommend(self, users: DataFrame, user_id: str, items: str = "items") -> DataFrame:
        """``user_id, item`` for every user; ``item`` NULL when no rule applies."""
        if self.n_rules == 0:
            return users.select(user_id, F.lit(None).cast(self.item_type).alias("item"))
        best = self.best_of_held(cut_lineage(self.held(users, user_id, items)), user_id)
        return users.select(user_id).join(best, user_id, "left")


def match_rules(users: DataFrame, rules: DataFrame, user_id: str, items: str = "items") -> DataFrame:
    """Every (user, rule) pair where the user holds the antecedent and lacks the consequent."""
    index = RuleIndex(rules)
    return index.pairs_of_held(index.held(users, user_id, items), user_id)


def recommend(users: DataFrame, rules: DataFrame, user_id: str, items: str = "items") -> DataFrame:
    """``user_id, item``: one row per user, ``item`` NULL when no rule applies."""
    return RuleIndex(rules).recommend(users, user_id, items)


def applicable_consequents(users: DataFrame, rules: DataFrame, user_id: str, items: str = "items") -> DataFrame:
    """``user_id, items``: distinct consequents of all applicable rules, ascending (empty if none)."""
    index = RuleIndex(rules)
    pairs = index.pairs_of_held(index.held(users, user_id, items), user_id)
    found = pairs.groupBy(user_id).agg(F.sort_array(F.collect_set("consequent")).alias("_c"))
    empty = F.array().cast(ArrayType(index.item_type))
    return users.select(user_id).join(found, user_id, "left").select(
        user_id, F.coalesce(F.col("_c"), empty).alias("items")
    )


def rule_coverage(users: DataFrame, rules: DataFrame, user_id: str, items: str = "items") -> DataFrame:
    """Every rule with ``users``: how many users it applies to (0 included)."""
    index = RuleIndex(rules)
    pairs = index.pairs_of_held(index.held(users, user_id, items), user_id)
    counts = pairs.groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("users"))
    return rules.join(counts, ["antecedent", "consequent"], "left").select(
        "antecedent", "consequent", "confidence", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")
    )


def rule_closure(users: DataFrame, rules: DataFrame, user_id: str, items: str = "items",
                 max_rounds: int | None = None) -> DataFrame:
    """``user_id, added, steps``: apply the best rule again and again until none applies.

    Each round recommends to the users whose set grew in the previous round,
    writes the winners once and adds them to the users' sets.  It ends because
    every step adds a new rule item, so there are at most as many rounds as
    distinct consequents.
    """
    spark = users.sparkSession
    index = RuleIndex(rules)
    empty = F.array().cast(ArrayType(index.item_type))
    if index.n_rules == 0 or max_rounds == 0:
        return users.select(user_id, empty.alias("added"), F.lit(0).alias("steps"))
    steps = fresh_dir(spark, "closure-steps")
    active = cut_lineage(index.held(users, user_id, items))
    for number in count():
        best = index.best_of_held(active, user_id)
        best.write.parquet(f"{steps}/step={number}")
        chosen = spark.read.schema(best.schema).parquet(f"{steps}/step={number}")
        if number + 1 == max_rounds or chosen.isEmpty():
            break
        active = cut_lineage(
            active.join(chosen, user_id).select(
                user_id, F.sort_array(F.concat("_held", F.array("item"))).alias("_held")
            )
        )
    taken = spark.read.schema(StructType([*best.schema, StructField("step", IntegerType())])).parquet(steps)
    per_user = taken.groupBy(user_id).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("step", "item"))), lambda s: s["item"]).alias("_a")
    )
    added = users.select(user_id).join(per_user, user_id, "left")
    return added.select(user_id, F.coalesce("_a", empty).alias("added")).withColumn("steps", F.size("added"))
