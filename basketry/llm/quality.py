"""Quality rules: fixed counts of a text, then a calibrated classifier.

The classifier is a logistic regression over the shares that hashed words and
runs of three bytes have in a text, so a text's length does not matter.  A part
of the labelled rows is kept from the fit and calibrates its output to a
probability, which is held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from basketry.llm.batches import map_columns
from basketry.llm.hashing import byte_table, mixed, window_hashes, word_hashes
from basketry.llm.labelled import MAX_TRAINING_ROWS, fitted_weights, labelled_texts, sigmoid

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
SPACED_WORDS = byte_table(SPACES, fold_case=False)
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Texts below this probability of good quality are rejected.
THRESHOLD = 0.5

FEATURE_BITS = 18
# After the weights come the bias and the calibration's slope and offset.
BIAS, SLOPE, OFFSET = range(1 << FEATURE_BITS, (1 << FEATURE_BITS) + 3)
RATE = 0.3
# Each share counts this much, so that one pass moves the weights far enough.
SCALE = 10.0
CALIBRATION_EVERY = 5


def repeated_words(words: np.ndarray, size: int = WINDOW_WORDS) -> int:
    """Words within windows of ``size`` words that occur twice or more, the first included.

    ``words`` are word hashes; equal 64-bit window hashes count as equal windows.
    """
    windows = window_hashes(words, size)
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    again = np.zeros(len(windows), np.int64)
    again[order[1:][same]] = again[order[:-1][same]] = 1
    change = np.zeros(len(words) + 1, np.int64)
    change[: len(windows)] += again
    change[size : size + len(windows)] -= again
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of ``text``."""
    text = text or ""
    raw = text.encode()
    words = word_hashes(text, SPACED_WORDS)
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    spaces = len(raw) - len(raw.translate(None, SPACES))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of ``text`` and the weight each has in it, repeats included."""
    words = word_hashes(text)
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint64)
    runs = mixed(raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:])
    numbers = (np.concatenate([words, runs]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    weight = np.repeat([SCALE / max(len(words), 1), SCALE / max(len(runs), 1)], [len(words), len(runs)])
    return numbers, weight


def fit(rows: Iterator[tuple[str | None, int]]) -> np.ndarray:
    """Weights, bias and calibration after one pass over labelled texts."""
    weights, squares = np.zeros(OFFSET + 1), np.full(OFFSET + 1, 1e-3)
    held: list[tuple[str | None, int]] = []
    for place, (text, label) in enumerate(rows):
        if place % CALIBRATION_EVERY == 0:
            held.append((text, label))
            continue
        numbers, share = shares(text)
        i, where = np.unique(np.append(numbers, BIAS), return_inverse=True)
        x = np.bincount(where, np.append(share, 1.0))
        slope = (sigmoid((weights[i] * x).sum()) - label) * x
        squares[i] += slope**2
        weights[i] -= RATE * slope / np.sqrt(squares[i])
    raw = np.array([raw_score(t, weights) for t, _ in held])
    weights[SLOPE], weights[OFFSET] = calibration(raw, np.array([y for _, y in held]))
    return weights


def calibration(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits ``labels`` to ``raw`` scores.

    Targets are smoothed by the class sizes, so that separable rows keep a
    finite slope.
    """
    good = int(labels.sum())
    targets = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    design = np.stack([raw, np.ones(len(raw))], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -500, 500)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (p - targets))
        found -= np.clip(step, -1, 1)
    return float(found[0]), float(found[1])


def raw_score(text: str | None, weights: np.ndarray) -> float:
    """Weighted sum of a text's features, not calibrated."""
    numbers, share = shares(text)
    return float((weights[numbers] * share).sum() + weights[BIAS])


def quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
    carry: bool = False,
) -> DataFrame:
    """Apply the quality rules to every document.

    Learns from ``labels`` (``doc_id``, ``quality``, 1 for good).  Returns one
    row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too
    few words or too many repeated ones), ``score`` (probability of good
    quality) and ``kept``.  A null text has no words and fails.
    Without labels every score is 0.5, which passes.  Other columns are
    ignored, but with ``carry`` the struct ``row`` holds the whole input row.
    """
    rows = labelled_texts(docs, labels, "quality", max_rows=max_training_rows)
    weights = docs.sparkSession.sparkContext.broadcast(fitted_weights(rows, fit, OFFSET + 1))

    def compute(texts: list) -> list[pa.Array]:
        w = weights.value
        numbers = np.array([counts(t) for t in texts], np.int64).reshape(-1, 5)
        failed = (numbers[:, 0] < MIN_WORDS) | (100 * numbers[:, 4] > MAX_REPEAT_PERCENT * numbers[:, 0])
        scores = [sigmoid(w[SLOPE] * raw_score(t, w) + w[OFFSET]) for t in texts]
        return [*(pa.array(c) for c in numbers.T), pa.array(failed), pa.array(scores, pa.float64())]

    fields = [
        *(StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        StructField("base_failed", BooleanType()),
        StructField("score", DoubleType()),
    ]
    carried = [F.struct("*").alias("row")] if carry else []
    texts = docs.select(*carried, "doc_id", F.col("text").cast("string").alias("text"))
    judged = map_columns(texts, ["text"], fields, compute)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the ``documents`` in ``folder``, learnt from its ``labels``."""
    return quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
