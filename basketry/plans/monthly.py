"""Refresh product rules every month and serve the month's baskets with them.

A month's rules come from the baskets of the month before, as far as their rows
had been loaded when the month began; rows loaded later never change them.
Rules and suggestions are stored by month (``rules/month=2026-02-01`` and
``suggestions/month=2026-02-01``), and refreshing a month replaces its own only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.mining import mine
from basketry.operators.recommend import recommend
from basketry.operators.rules import association_rules
from basketry.session import cut_lineage, saved_table
from basketry.sources.store import load_rules, save_rules


def baskets_by_loading(rows: DataFrame) -> DataFrame:
    """Each basket in parts, by the month from whose beginning on they are known.

    Returns ``basket_id``, ``parts`` (``known``, ``codes``, ``first_ts``) and the
    months of the parts' first times, ``month`` and ``last_month``.  Baskets
    without any time are left out.
    """
    known = F.add_months(F.trunc("loaded_at", "month"), 1).alias("known")
    parts = rows.groupBy("basket_id", known).agg(F.collect_set("item_code").alias("codes"), F.min("ts").alias("first_ts"))
    month = lambda time: F.trunc(time, "month")
    return (
        parts.groupBy("basket_id")
        .agg(
            F.collect_list(F.struct("known", "codes", "first_ts")).alias("parts"),
            month(F.min("first_ts")).alias("month"),
            month(F.max("first_ts")).alias("last_month"),
        )
        .where(F.col("month").isNotNull())
    )


def _codes(parts) -> F.Column:
    return F.sort_array(F.array_distinct(F.flatten(F.transform(parts, lambda p: p["codes"])))).alias("items")


def known_baskets(baskets: DataFrame, month: dt.date) -> DataFrame:
    """``basket_id, items``: the baskets of the month before ``month``, as known when ``month`` began."""
    before = F.add_months(F.lit(month), -1)
    parts = F.filter("parts", lambda p: p["known"] <= F.lit(month))
    # The two comparisons skip most of the stored table; the time of the known parts decides.
    near = baskets.where((F.col("month") <= before) & (F.col("last_month") >= before))
    timed = near.where(F.trunc(F.array_min(F.transform(parts, lambda p: p["first_ts"])), "month") == before)
    return timed.select("basket_id", _codes(parts)).where(F.size("items") > 0)


def refresh_month(baskets: DataFrame, month: dt.date, store: str, min_support: float, min_confidence: float) -> None:
    """Store the rules and suggestions of one month, in place of those it had."""
    spark = baskets.sparkSession
    item_type = baskets.schema["parts"].dataType.elementType["codes"].dataType.elementType
    path = f"{store}/rules/month={month}"
    training = cut_lineage(known_baskets(baskets, month))
    save_rules(association_rules(mine(training, min_support).itemsets, min_confidence), path)
    own = baskets.where(F.col("month") == F.lit(month)).select("basket_id", _codes("parts")).where(F.size("items") > 0)
    suggested = recommend(own, load_rules(spark, path, item_type), "basket_id")
    suggested.withColumnRenamed("item", "item_code").write.mode("overwrite").parquet(f"{store}/suggestions/month={month}")


def refresh_months(rows: DataFrame, store: str, min_support: float, min_confidence: float) -> DataFrame:
    """Refresh every month that has baskets; returns the stored ``basket_id, month, item_code``."""
    spark: SparkSession = rows.sparkSession
    baskets = saved_table(baskets_by_loading(rows), "baskets-by-loading")
    # One row per month of the calendar.
    months = [r["month"] for r in baskets.select("month").distinct().orderBy("month").collect()]
    for month in months:
        refresh_month(baskets, month, store, min_support, min_confidence)
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = f"basket_id {types['basket_id']}, item_code {types['item_code']}, month date"
    if not months:
        return spark.createDataFrame([], schema).select("basket_id", "month", "item_code")
    return spark.read.schema(schema).parquet(f"{store}/suggestions").select("basket_id", "month", "item_code")
