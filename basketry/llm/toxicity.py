"""Toxicity scores from an online logistic regression over hashed n-grams.

Features are the words, word pairs and pairs with one word between of a text,
each counted once.  FTRL-proximal learning gives every feature a rate of its
own and an L1 penalty that leaves most weights at zero, so the weights are few
enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from basketry.llm.batches import map_columns
from basketry.llm.hashing import mixed, word_hashes
from basketry.llm.labelled import MAX_TRAINING_ROWS, fitted_weights, labelled_texts, sigmoid

FEATURE_BITS = 20
BIAS = 1 << FEATURE_BITS
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.0
THRESHOLD = 0.7


def features(text: str | None) -> np.ndarray:
    """Numbers of the words, pairs and skip pairs of ``text``, repeats included."""
    words = word_hashes(text)
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    skips = mixed(words[:-2] * np.uint64(5) + words[2:])
    return (np.concatenate([words, pairs, skips]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit(rows: Iterator[tuple[str | None, int]]) -> np.ndarray:
    """Weights after one pass over labelled texts; the last one is the bias."""
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        penalty = np.where(i == BIAS, 0.0, L1)
        pulled = np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty, 0)
        return -pulled / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for text, label in rows:
        i = np.append(np.unique(features(text)), BIAS)
        w = weights(i)
        error = sigmoid(w.sum()) - label
        z[i] += error - (np.sqrt(n[i] + error**2) - np.sqrt(n[i])) / ALPHA * w
        n[i] += error**2
    return weights(np.arange(BIAS + 1))


def score(text: str | None, weights: np.ndarray) -> float:
    """Probability of the label 1; a text without words gets that of the bias."""
    i = features(text)
    used = np.unique(i[weights[i] != 0])
    return sigmoid(float(weights[used].sum() + weights[BIAS]))


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
    carry: bool = False,
) -> DataFrame:
    """Score every document for toxicity.

    Learns from ``labels`` (``doc_id``, ``toxic``) whose ids hash outside the
    held-out third.  Returns one row per row of ``docs``: ``doc_id``,
    ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``
    on).  Null and empty texts are scored like a text without words; a null id
    is not held out.  Without labels every score is 0.5.  Other columns are
    ignored, but with ``carry`` the struct ``row`` holds the whole input row.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    rows = labelled_texts(docs, labels, "toxic", ~held_out, max_training_rows)
    weights = docs.sparkSession.sparkContext.broadcast(fitted_weights(rows, fit, BIAS + 1))

    def compute(texts: list) -> list[pa.Array]:
        return [pa.array([score(t, weights.value) for t in texts], pa.float64())]

    carried = [F.struct("*").alias("row")] if carry else []
    texts = docs.select(*carried, "doc_id", held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    scored = map_columns(texts, ["text"], [StructField("score", DoubleType())], compute)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` in ``folder``, learnt from its ``labels``."""
    return toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
