"""Suggest a missing popular item with a model learnt from whole baskets.

A rule looks at a few items that go together.  The model weighs all popular
items that a basket holds, and those it lacks, to tell which one was left out:
a softmax regression whose classes are the popular items.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.mining import frequent_items, min_count_for

ITERATIONS = 50
PENALTY = 1e-4


def popular_items(baskets: DataFrame, min_support: float) -> list:
    """Items that at least ``min_support`` of the baskets hold, most popular first, ties ascending.

    There are at most the mean basket size divided by ``min_support`` of them,
    whatever the number of baskets.
    """
    found = frequent_items(baskets, min_count_for(min_support, baskets.count()))
    return [r["item"] for r in found.orderBy(F.desc("freq"), "item").collect()]


def hidden_trials(baskets: DataFrame, basket_id: str, popular: list) -> DataFrame:
    """``basket_id, held, place``: one row for each popular item of a basket, which is hidden.

    ``held`` tells for each popular item whether the rest of the basket holds
    it; ``place`` is the hidden item's place in ``popular``.
    """
    listed = F.array(*map(F.lit, popular))
    held = F.transform(listed, lambda p: F.array_contains("items", p))
    places = F.filter(F.sequence(F.lit(0), F.lit(len(popular) - 1)), lambda i: F.col("all")[i])
    return (
        baskets.select(basket_id, held.alias("all"))
        .select(basket_id, "all", F.explode(places).alias("place"))
        .select(basket_id, F.transform("all", lambda h, i: h & (i != F.col("place"))).alias("held"), "place")
    )


def _features() -> Column:
    return array_to_vector(F.transform("held", lambda h: h.cast("double"))).alias("features")


def fit_suggestions(training: DataFrame, basket_id: str, popular: list, path: str) -> None:
    """Learn from the training baskets which item is missing and store the model at ``path``.

    Equal trials are merged to one row with a weight first, so each pass of the
    fit reads no more rows than there are different ones.
    """
    trials = hidden_trials(training, basket_id, popular).groupBy("held", "place").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    regression = LogisticRegression(
        labelCol="place", weightCol="weight", family="multinomial", maxIter=ITERATIONS, regParam=PENALTY
    )
    regression.fit(trials.select(_features(), F.col("place").cast("double"), "weight")).write().save(path)


def suggest(spark: SparkSession, baskets: DataFrame, basket_id: str, popular: list, path: str) -> DataFrame:
    """Hide each popular item of each basket and let the model stored at ``path`` name a missing one.

    Returns ``basket_id, hidden, suggested`` and ``baseline``, the most popular
    item that the rest of the basket lacks.
    """
    model = LogisticRegressionModel.load(path)
    scored = model.transform(hidden_trials(baskets, basket_id, popular).select("*", _features()))
    # The best score among the items that are lacking; ties to the more popular one.
    score = vector_to_array("rawPrediction")
    lacking = F.filter(
        F.transform("held", lambda h, i: F.when(~h, F.struct(score[i].alias("score"), (-i).alias("place")))),
        lambda s: s.isNotNull(),
    )
    name = lambda place: F.element_at(F.array(*map(F.lit, popular)), (place + 1).cast("int"))
    return scored.select(
        basket_id,
        name(F.col("place")).alias("hidden"),
        name(-F.array_max(lacking)["place"]).alias("suggested"),
        name(F.array_position("held", False) - 1).alias("baseline"),
    )


def hits(suggestions: DataFrame) -> DataFrame:
    """One row: ``trials``, and the ``hits`` of the model and of the baseline."""
    right = lambda column: F.count_if(F.col(column) == F.col("hidden"))
    return suggestions.agg(
        F.count(F.lit(1)).alias("trials"), right("suggested").alias("hits"), right("baseline").alias("baseline_hits")
    )
