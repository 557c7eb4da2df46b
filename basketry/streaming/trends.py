"""Each week's fastest rising products, from item rows that arrive as a stream.

A product's baskets of a week are counted by the time of the scan, however late
the row arrives, up to ``MOST_DAYS_LATE``.  Spark's state store remembers which
baskets of which week have been counted.  A watermark on the time of loading
tells when no more row can count for a week; Spark then drops the week's state.

Rescans and rows sent again add nothing.  Each batch writes the new baskets per
week and product, in a folder of its own, so a batch repeated after a restart
counts once.

For state larger than the executors' memory, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.streaming.jobs import _changes, _start, _write_changes

MOST_DAYS_LATE = 28
# Spark allows two watermarks only in queries limited to one operator with state.
ONE_STATE_SETTING = "spark.sql.streaming.statefulOperator.allowMultiple"
# Loads may come this much out of order.
LOADING_SLACK = "1 day"

_WEEK_COUNTS = T.StructType(
    [
        T.StructField("week", T.DateType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("baskets", T.LongType()),
    ]
)


def _in_time() -> Column:
    """Whether a row has a time of scanning and came at most ``MOST_DAYS_LATE`` after it; never null."""
    return F.coalesce(F.col("loaded_at") <= F.col("ts") + F.make_interval(days=F.lit(MOST_DAYS_LATE)), F.lit(False))


def _new_baskets(rows: DataFrame) -> DataFrame:
    """``week, item_code, basket_id, closes``: each combination once over the whole stream.

    Of the two watermarks, Spark takes the earlier one, which is that of
    loading: a week closes ``MOST_DAYS_LATE`` after its end, so later than any row
    of it is loaded.
    """
    # The Monday on or before the day of the scan.
    week = F.date_sub(F.next_day(F.to_date("ts"), "Mon"), 7)
    return (
        rows.withColumn("_loaded", F.col("loaded_at").cast("timestamp"))
        .withWatermark("_loaded", LOADING_SLACK)
        .where(F.col("item_code").isNotNull() & _in_time())
        .select(week.alias("week"), "item_code", "basket_id", "_loaded")
        .withColumn("closes", F.date_add("week", 7 + MOST_DAYS_LATE).cast("timestamp"))
        .withWatermark("closes", "0 seconds")
        .dropDuplicates(["closes", "week", "item_code", "basket_id"])
    )


def _add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("week", "item_code").agg(F.sum("baskets").alias("baskets"))


def start_week_counts(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the baskets of every week and product of the streamed item ``rows``."""

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy("week", "item_code").agg(F.count(F.lit(1)).alias("baskets"))

    conf = rows.sparkSession.conf
    before = conf.get(ONE_STATE_SETTING)
    # A query copies the session's settings when it starts, so others keep theirs.
    conf.set(ONE_STATE_SETTING, "false")
    try:
        return _start(_new_baskets(rows), _write_changes(table, _WEEK_COUNTS, count, _add_counts), checkpoint, trigger)
    finally:
        conf.set(ONE_STATE_SETTING, before)


def start_late_rows(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set aside, whole, the streamed item ``rows`` without a time of scanning or that came too late."""
    writer = rows.where(~_in_time()).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(table)


def week_counts(spark: SparkSession, table: str) -> DataFrame:
    """``week, item_code, baskets`` over every batch so far."""
    return _add_counts(_changes(spark, table, _WEEK_COUNTS))


def rising_products(counts: DataFrame, places: int = 10) -> DataFrame:
    """``week, position, item_code, baskets, previous``: each week's products with the highest rise.

    A product's rise is its baskets less those of the week before (``previous``),
    and must be above 0; equal rises go by code.  The first week with rows, and
    weeks after one without, have nothing to compare with and are left out.
    """
    known = counts.select(F.date_add("week", 7).alias("week")).distinct()
    before = counts.select(F.date_add("week", 7).alias("week"), "item_code", F.col("baskets").alias("previous"))
    compared = (
        counts.join(known, "week", "left_semi")
        .join(before, ["week", "item_code"], "left")
        .fillna(0, ["previous"])
        .where(F.col("baskets") > F.col("previous"))
    )
    # Spark cuts each partition to the first places before it brings a week together.
    order = Window.partitionBy("week").orderBy((F.col("previous") - F.col("baskets")).asc(), "item_code")
    return (
        compared.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= places)
        .select("week", (F.col("position") - 1).alias("position"), "item_code", "baskets", "previous")
    )
