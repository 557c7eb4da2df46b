"""Frequent itemsets of basket files that keep arriving.

Each micro-batch sets bad lines aside, stores its baskets and brings the
itemsets up to date (see :mod:`basketry.operators.incremental`).  What a batch
writes depends only on its rows and on the batches before it, and lies in
folders of its own.  So a batch that is run again after a restart replaces its
own results, and every file counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.incremental import updated_itemsets
from basketry.operators.mining import item_counts, min_count_for, mine
from basketry.sources.lines import read_baskets, validate_baskets
from basketry.streaming.jobs import _changes, _start, _write_changes, read_versions

_BASKETS = T.StructType([T.StructField("items", T.ArrayType(T.IntegerType()))])
_COUNTS = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("freq", T.LongType())])
_SETS = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.IntegerType())),
        T.StructField("freq", T.LongType()),
        T.StructField("frequent", T.BooleanType()),
    ]
)
_SIZES = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "min_count")])

# Of a handful of baskets nearly every combination of items is frequent, far too
# many to list.  Itemsets are stored once there are this many baskets.
FIRST_BASKETS = 50


def _count_items(baskets: DataFrame) -> DataFrame:
    """Baskets of each item; the row without an item holds the number of baskets."""
    return item_counts(baskets.select(F.concat("items", F.array(F.lit(None).cast("int"))).alias("items")))


def _add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item").agg(F.sum("freq").alias("freq"))


def _update(state: str, min_support: float):
    count = _write_changes(f"{state}/items", _COUNTS, _count_items, _add_counts)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        validate_baskets(batch).write.mode("overwrite").parquet(f"{state}/quarantine/batch={batch_id}")
        read_baskets(batch).select("items").write.mode("overwrite").parquet(f"{state}/baskets/batch={batch_id}")
        batch.unpersist()
        baskets = read_versions(spark, f"{state}/baskets", _BASKETS)
        added = baskets.where(F.col("batch") == batch_id).select("items")
        count(added, batch_id)
        totals = _add_counts(_changes(spark, f"{state}/items", _COUNTS)).persist()
        n = (totals.where("item is null").first() or {"freq": 0})["freq"]
        min_count = min_count_for(min_support, n)
        kept = read_versions(spark, f"{state}/itemsets", _SETS).where(F.col("batch") == batch_id - 1).drop("batch")
        if n >= FIRST_BASKETS:
            known_items = totals.where("item is not null")
            kept = updated_itemsets(kept, added, baskets.select("items"), known_items, min_count)
        kept.write.mode("overwrite").parquet(f"{state}/itemsets/batch={batch_id}")
        totals.unpersist()
        sizes = spark.createDataFrame([(n, min_count)], _SIZES)
        sizes.write.mode("overwrite").parquet(f"{state}/sizes/batch={batch_id}")

    return update


def start_itemsets(
    lines: DataFrame, state: str, checkpoint: str, min_support: float, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the frequent itemsets of streamed basket ``lines`` in the folder ``state``."""
    return _start(lines, _update(state, min_support), checkpoint, trigger)


def basket_numbers(spark: SparkSession, state: str) -> DataFrame:
    """``batch, n, min_count``: valid baskets so far and the count that makes a set frequent, after each batch."""
    return read_versions(spark, f"{state}/sizes", _SIZES).select("batch", "n", "min_count")


def itemsets_so_far(spark: SparkSession, state: str, min_support: float) -> DataFrame:
    """``items, freq``: the frequent itemsets of all valid baskets that have arrived."""
    last = basket_numbers(spark, state).orderBy(F.desc("batch")).first()
    if last is None or last["n"] < FIRST_BASKETS:
        return mine(read_versions(spark, f"{state}/baskets", _BASKETS).select("items"), min_support).itemsets
    stored = read_versions(spark, f"{state}/itemsets", _SETS).where((F.col("batch") == last["batch"]) & F.col("frequent"))
    return stored.select("items", "freq")
