"""Fit a small text model on labelled documents.

Training reads a bounded number of labelled rows in one task, so the model
does not change with the number of executors; scoring covers every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that a model is fitted on at most; their choice depends on the
# ids alone.  It bounds the training time and the text that one task reads.
MAX_TRAINING_ROWS = 20_000


def labelled_texts(
    docs: DataFrame, labels: DataFrame, target: str, usable: Column | None = None, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """``text`` and ``label`` of up to ``max_rows`` labelled documents, in one partition.

    The rows come in the order of a hash of their ids.  Null labels and ids
    are left out; the larger of several labels for one id counts.  An id that
    many rows of ``docs`` share gives one row, with the first text in order.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
    # At most max_rows rows of two numbers each are broadcast.
    chosen = F.broadcast(known.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(max_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    single = texts.groupBy("place", "doc_id", "label").agg(F.min("text").alias("text"))
    return single.repartition(1).sortWithinPartitions("place", "doc_id").select("text", "label")


def fitted_weights(
    rows: DataFrame, fit: Callable[[Iterator[tuple[str | None, int]]], np.ndarray], size: int
) -> np.ndarray:
    """Run ``fit`` over ``rows`` in a task and return its ``size`` weights.

    Only weights other than zero travel to the driver.  Without labelled rows
    all weights are zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())
        )
        weights = fit(pairs)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used].astype(np.float64))], ["i", "w"])

    weights = np.zeros(size, np.float32)
    found = rows.mapInArrow(run, "i long, w double").toPandas()
    weights[found["i"].to_numpy(np.int64)] = found["w"].to_numpy(np.float32)
    return weights


def sigmoid(x: float) -> float:
    """Logistic function, for any size of ``x``."""
    return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))
