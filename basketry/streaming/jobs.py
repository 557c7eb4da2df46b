"""Structured Streaming jobs: running counts, basket upserts, streamed mining and scoring.

Every job writes through ``foreachBatch`` into a *versioned table*: each
micro-batch writes its rows to ``<table>/batch=<id>``, replacing that one
folder.  Structured Streaming replays a batch with the same id and the same
input after a restart, so a replay rewrites the same folder and nothing is
lost or counted twice; the source's offsets live in the query checkpoint.
Readers take, per key, the row of the latest batch, or add the batches up.

* :func:`start_item_counts` - running basket and row counts per product code:
  each batch writes its own count per (code, basket) pair.
* :func:`start_basket_upserts` - a basket table merged by basket_id: each batch
  writes the codes it brings per basket, which insert a basket or extend a known
  one.  Late rows simply update an older basket; none is dropped.
  Neither of these two reads earlier batches or keeps state in memory.  Every
  ``COMPACT_EVERY`` batches, all so far are merged into a snapshot, so readers
  open one snapshot and a few batches.
* :func:`start_frequent_items` - basket files validated as they land (bad
  lines quarantined per batch), per-batch item counts and basket counts; the
  final answer sums them and applies the support threshold over all baskets.
* :func:`start_recommendations` - user lines scored as they arrive against
  rules indexed once; each user's row is written by exactly one batch.

All jobs run with ``availableNow`` triggers by default (process what has
arrived, then stop), which suits scheduled incremental runs; pass another
trigger for a continuously running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.mining import min_count_for
from basketry.operators.recommend import RuleIndex
from basketry.sources.lines import read_baskets, read_users, validate_baskets, validate_users


def table_stream(spark: SparkSession, path: str, schema: T.StructType | str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or one file read as its own stream)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet"):
        # A single file: a one-file glob under its folder.
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def read_versions(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All versions of a versioned table with their ``batch`` (no rows if it does not exist yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the columns of the row from the latest batch."""
    values = [c for c in versions.columns if c not in keys and c != "batch"]
    newest = F.max_by(F.struct(*values), F.col("batch"))
    return versions.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _start(frame: DataFrame, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = frame.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ------------------------------------------------------- merged changes

# Batches between two snapshots of a table of changes.
COMPACT_EVERY = 20


def _changes(spark: SparkSession, table: str, schema: T.StructType, last: int | None = None) -> DataFrame:
    """The newest snapshot before batch ``last`` (default: the latest one) and all later changes.

    A batch starts only after the snapshots before it are complete, so a
    snapshot still being written is never read.
    """
    batches = read_versions(spark, f"{table}/changes", schema)
    if last is None:
        last = batches.agg(F.max("batch")).first()[0] or 0
    start = last - last % COMPACT_EVERY
    recent = batches.where(F.col("batch") >= start).drop("batch")
    if start == 0:
        return recent
    return recent.unionByName(spark.read.schema(schema).parquet(f"{table}/snapshots/before={start}"))


def _write_changes(
    table: str,
    schema: T.StructType,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
):
    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            merged = merge(_changes(batch.sparkSession, table, schema, batch_id))
            merged.write.mode("overwrite").parquet(f"{table}/snapshots/before={batch_id + 1}")

    return write


# ------------------------------------------------------------ item counts

_PAIR_COUNTS = T.StructType(
    [
        T.StructField("item_code", T.StringType(), True),
        T.StructField("basket_id", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


def _count_pairs(rows: DataFrame) -> DataFrame:
    known = rows.where(F.col("item_code").isNotNull())
    return known.groupBy("item_code", "basket_id").agg(F.count(F.lit(1)).alias("rows"))


def _add_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_code", "basket_id").agg(F.sum("rows").alias("rows"))


def start_item_counts(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's row counts per (code, basket) pair."""
    return _start(rows, _write_changes(table, _PAIR_COUNTS, _count_pairs, _add_pairs), checkpoint, trigger)


def item_counts(spark: SparkSession, table: str) -> DataFrame:
    """``item_code, baskets, rows`` over every batch so far; a null basket_id is no basket."""
    return _add_pairs(_changes(spark, table, _PAIR_COUNTS)).groupBy("item_code").agg(
        F.count("basket_id").alias("baskets"), F.sum("rows").alias("rows")
    )


# ---------------------------------------------------------- basket upserts

_BASKETS = T.StructType(
    [
        T.StructField("basket_id", T.LongType(), True),
        T.StructField("items", T.ArrayType(T.StringType()), True),
    ]
)


def _collect_baskets(rows: DataFrame) -> DataFrame:
    known = rows.where(F.col("item_code").isNotNull())
    return known.groupBy("basket_id").agg(F.collect_set("item_code").alias("items"))


def _merge_baskets(changes: DataFrame) -> DataFrame:
    merged = F.sort_array(F.array_distinct(F.flatten(F.collect_list("items"))))
    return changes.groupBy("basket_id").agg(merged.alias("items"))


def start_basket_upserts(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of item rows into the basket table by basket_id."""
    rows = rows.select("basket_id", "item_code")
    return _start(rows, _write_changes(table, _BASKETS, _collect_baskets, _merge_baskets), checkpoint, trigger)


def basket_table(spark: SparkSession, table: str) -> DataFrame:
    """``basket_id, items, n_items``: every basket with all codes that have arrived."""
    return _merge_baskets(_changes(spark, table, _BASKETS)).withColumn("n_items", F.size("items"))


# ------------------------------------------------------ streamed mining

_ITEM_DELTAS = T.StructType(
    [T.StructField("item", T.IntegerType(), True), T.StructField("freq", T.LongType(), True)]
)


def _count_batch(state: str):
    def count(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        validate_baskets(batch).write.mode("overwrite").parquet(f"{state}/quarantine/batch={batch_id}")
        baskets = read_baskets(batch)
        # A NULL entry per basket carries the basket count next to the item counts.
        with_sentinel = F.concat(F.col("items"), F.array(F.lit(None).cast("int")))
        deltas = baskets.select(F.explode(with_sentinel).alias("item")).groupBy("item").agg(
            F.count(F.lit(1)).alias("freq")
        )
        deltas.write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")
        batch.unpersist()

    return count


def start_frequent_items(lines: DataFrame, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate and count basket lines as their files arrive."""
    return _start(lines, _count_batch(state), checkpoint, trigger)


def frequent_items_so_far(spark: SparkSession, state: str, min_support: float) -> DataFrame:
    """``item, freq`` over every batch so far, thresholded over all valid baskets."""
    totals = read_versions(spark, f"{state}/counts", _ITEM_DELTAS).groupBy("item").agg(
        F.sum("freq").cast("bigint").alias("freq")
    )
    n_row = totals.where(F.col("item").isNull()).first()
    n = int(n_row["freq"]) if n_row else 0
    threshold = max(min_count_for(min_support, n), 1)
    return totals.where(F.col("item").isNotNull() & (F.col("freq") >= F.lit(threshold)))


def quarantined(spark: SparkSession, state: str) -> DataFrame:
    """Bad lines set aside by the streamed validation."""
    try:
        return spark.read.parquet(f"{state}/quarantine")
    except AnalysisException:
        return spark.createDataFrame([], "line_id bigint")


# ------------------------------------------------------ streamed scoring

_RECS = T.StructType([T.StructField("user_no", T.LongType(), True), T.StructField("item", T.IntegerType(), True)])


def _score_batch(index: RuleIndex, state: str):
    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        validate_users(batch).write.mode("overwrite").parquet(f"{state}/quarantine/batch={batch_id}")
        recs = index.recommend(read_users(batch), "user_no")
        recs.write.mode("overwrite").parquet(f"{state}/recs/batch={batch_id}")
        batch.unpersist()

    return score


def start_recommendations(lines: DataFrame, rules: DataFrame, state: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Score user lines as they arrive; the rules are indexed once for all batches."""
    index = RuleIndex(rules)
    return _start(lines, _score_batch(index, state), checkpoint, trigger)


def recommendations_so_far(spark: SparkSession, state: str) -> DataFrame:
    """``user_no, item`` of every user scored so far (one row per user)."""
    return latest(read_versions(spark, f"{state}/recs", _RECS), ["user_no"])
