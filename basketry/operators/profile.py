"""Dataset profiles: length histograms, size bands, published statistics, spot counts.

All are single-pass aggregations with partial aggregation; the fixed label
tables (seven histogram buckets, five size bands) are joined in so that
empty buckets still show a 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import strip_controls

# Length-histogram buckets: inclusive upper bounds 10, 100, 500, 800, 1000 and
# 1195, then an overflow bucket.
HISTOGRAM_BUCKETS = [
    ("<=10", 10),
    ("11-100", 100),
    ("101-500", 500),
    ("501-800", 800),
    ("801-1000", 1000),
    ("1001-1195", 1195),
    (">1195", None),
]

# User size bands used to balance recommendation work, by distinct items held:
# up to 25, 26-50, 51-100, 101-500 and above 500.
SIZE_BANDS = [
    ("<=25", 25),
    ("26-50", 50),
    ("51-100", 100),
    ("101-500", 500),
    (">500", None),
]


def _label(length: Column, table: list[tuple[str, int | None]]) -> Column:
    expr = None
    for label, bound in table:
        cond = F.lit(True) if bound is None else length <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _all_labels(df: DataFrame, label_col: str, table, count_cols: dict[str, Column]) -> DataFrame:
    spark = df.sparkSession
    labels = spark.createDataFrame([(label, i) for i, (label, _) in enumerate(table)], f"{label_col} string, _order int")
    counted = df.groupBy(label_col).agg(*[expr.alias(name) for name, expr in count_cols.items()])
    out = F.broadcast(labels).join(counted, label_col, "left")
    return out.select(
        label_col, *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in count_cols]
    )


def one_row_join(frames: list[DataFrame]) -> DataFrame:
    """Side by side columns of one-row aggregates: a union and a one-group aggregate, no join."""
    columns = [c for frame in frames for c in frame.columns]
    union = frames[0].unionByName(frames[1], allowMissingColumns=True) if len(frames) > 1 else frames[0]
    for frame in frames[2:]:
        union = union.unionByName(frame, allowMissingColumns=True)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def length_bucket(length: Column) -> Column:
    """The histogram bucket label of a length."""
    return _label(length, HISTOGRAM_BUCKETS)


def size_band(n_items: Column) -> Column:
    """The size band label of a number of distinct items."""
    return _label(n_items, SIZE_BANDS)


def length_histogram(lengths: DataFrame, length_col: str, count_name: str = "lines") -> DataFrame:
    """``bucket, <count_name>`` over the seven buckets, all present."""
    labelled = lengths.select(length_bucket(F.col(length_col)).alias("bucket"))
    return _all_labels(labelled, "bucket", HISTOGRAM_BUCKETS, {count_name: F.count(F.lit(1))})


def raw_token_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Histogram of raw token counts per line, without validation.

    The line is stripped of characters at or below U+0020 and split at every
    single space; empty fields count and an empty line has length 1.
    """
    lengths = lines.select(F.size(F.split(strip_controls(F.col(line_col)), " ", -1)).alias("_len"))
    return length_histogram(lengths, "_len")


def segment_users(users: DataFrame, id_col: str, n_items: str = "n_items") -> DataFrame:
    """``id, n_items, band`` for every user."""
    return users.select(id_col, F.col(n_items).cast("int").alias("n_items"), size_band(F.col(n_items)).alias("band"))


def band_counts(sized: DataFrame, n_items: str, counts: dict[str, Column]) -> DataFrame:
    """Counts per size band, all five bands present."""
    labelled = sized.withColumn("band", size_band(F.col(n_items)))
    return _all_labels(labelled, "band", SIZE_BANDS, counts)


def dataset_profile(lines_by_dataset: dict[str, DataFrame], items: str = "items") -> DataFrame:
    """``dataset, records, items, min_len, max_len, avg_len`` per named dataset.

    ``items`` counts distinct item values; lengths count tokens, repeats included.
    """
    out = None
    for name, df in lines_by_dataset.items():
        records = df.agg(
            F.count(F.lit(1)).alias("records"),
            F.min(F.size(items)).cast("int").alias("min_len"),
            F.max(F.size(items)).cast("int").alias("max_len"),
            F.avg(F.size(items)).cast("double").alias("avg_len"),
        )
        distinct = df.select(F.explode(items).alias("_i")).agg(F.count_distinct("_i").alias("items"))
        row = one_row_join([records, distinct]).select(
            F.lit(name).alias("dataset"), "records", "items", "min_len", "max_len", "avg_len"
        )
        out = row if out is None else out.unionByName(row)
    return out


def approx_distinct_items(lines_by_dataset: dict[str, DataFrame], items: str = "items", rsd: float = 0.01) -> DataFrame:
    """``dataset, items``: HyperLogLog++ estimate of distinct item values (relative sd ``rsd``)."""
    out = None
    for name, df in lines_by_dataset.items():
        row = df.select(F.explode(items).alias("_i")).agg(
            F.approx_count_distinct("_i", rsd).cast("double").alias("items")
        ).select(F.lit(name).alias("dataset"), "items")
        out = row if out is None else out.unionByName(row)
    return out


def count_containing(lines: DataFrame, include: list[str], exclude: list[str], line_col: str = "line") -> DataFrame:
    """``n_lines``: lines whose raw tokens hold every ``include`` and no ``exclude`` token.

    Tokens are compared as exact strings, without validation of the line.
    """
    tokens = F.split(strip_controls(F.col(line_col)), " ", -1)
    cond = F.lit(True)
    for token in include:
        cond = cond & F.array_contains(tokens, F.lit(token))
    if exclude:
        cond = cond & ~F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in exclude]))
    return lines.agg(F.count_if(cond).cast("bigint").alias("n_lines"))


def basket_table_profile(item_rows: DataFrame, baskets: DataFrame) -> DataFrame:
    """``rows, null_code_rows, records, items, min_len, max_len, avg_len`` of an item-row table."""
    rows = item_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("item_code").isNull()).cast("bigint").alias("null_code_rows"),
        F.count_distinct("item_code").alias("items"),
    )
    sizes = baskets.agg(
        F.count(F.lit(1)).alias("records"),
        F.min("n_items").cast("int").alias("min_len"),
        F.max("n_items").cast("int").alias("max_len"),
        F.avg("n_items").cast("double").alias("avg_len"),
    )
    return one_row_join([rows, sizes]).select("rows", "null_code_rows", "records", "items", "min_len", "max_len", "avg_len")
