"""Parquet stores for rules, itemset models and quarantined lines.

Rules pass from the mining job to the recommendation job through a folder,
read back with a fixed schema (nothing inferred), so confidences survive to
the last bit.  A model is its itemsets plus one metadata row (``n``,
``min_support``, ``min_count``), enough to derive rules at another
confidence without mining again.  Every save replaces its folder whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.operators.mining import MiningResult


def rule_schema(item_type: T.DataType = T.IntegerType()) -> T.StructType:
    """``antecedent ARRAY<item>, consequent item, confidence DOUBLE``."""
    return T.StructType(
        [
            T.StructField("antecedent", T.ArrayType(item_type), True),
            T.StructField("consequent", item_type, True),
            T.StructField("confidence", T.DoubleType(), True),
        ]
    )


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def save_rules(rules: DataFrame, path: str) -> None:
    """Store rules as Parquet, replacing the folder."""
    rules.select("antecedent", "consequent", "confidence").write.mode("overwrite").parquet(path)


def load_rules(spark: SparkSession, path: str, item_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Stored rules with the fixed schema; a missing or empty folder gives no rows."""
    return _read_or_empty(spark, path, rule_schema(item_type))


def save_quarantine(rejected: DataFrame, path: str) -> None:
    """Store rejected input lines (with their reason) as Parquet, replacing the folder."""
    rejected.write.mode("overwrite").parquet(path)


_META = T.StructType(
    [
        T.StructField("n", T.LongType(), False),
        T.StructField("min_support", T.DoubleType(), False),
        T.StructField("min_count", T.LongType(), False),
    ]
)


@dataclass
class StoredModel:
    itemsets: DataFrame
    n: int
    min_support: float
    min_count: int


def save_model(result: MiningResult, path: str) -> None:
    """Store the itemsets and one metadata row under ``path``."""
    spark = result.itemsets.sparkSession
    result.itemsets.write.mode("overwrite").parquet(f"{path}/itemsets")
    meta = spark.createDataFrame([(int(result.n), float(result.min_support), int(result.min_count))], _META)
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/metadata")


def load_model(spark: SparkSession, path: str, item_type: T.DataType = T.IntegerType()) -> StoredModel:
    """Read a model saved by :func:`save_model`."""
    schema = T.StructType(
        [T.StructField("items", T.ArrayType(item_type), True), T.StructField("freq", T.LongType(), True)]
    )
    itemsets = spark.read.schema(schema).parquet(f"{path}/itemsets")
    row = spark.read.schema(_META).parquet(f"{path}/metadata").first()
    return StoredModel(itemsets, int(row["n"]), float(row["min_support"]), int(row["min_count"]))
