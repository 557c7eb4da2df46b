"""Count the tokens of each document in flat token files.

A flat file holds packed token ids and nothing else: an end-of-document id
closes each document.  Files are read in blocks by parallel tasks, each of which
finds the separators of its blocks with one vectorised comparison.  A running
sum and a running maximum over the blocks of a file then tell every block how
many documents came before it and where the open one started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.shared_files import open_to_read, storage_uri
from basketry.session import saved_table

BLOCK_TOKENS = 4 << 20
SCANNED = "path string, start long, tokens long, ends array<long>"


def token_counts(
    spark: SparkSession, folder: str, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Token count of every document in the flat files below ``folder``.

    Ids are little-endian unsigned integers of ``token_bytes`` bytes.  Returns
    ``path``, ``place`` (0, 1, ... within the file), ``start`` (in tokens),
    ``n_tokens`` without the separator, and ``closed``.  Neighbouring separators
    enclose a document of no tokens.  Tokens after the last separator are a
    document that is not closed; empty files have no documents.
    """
    storage_uri(folder)  # Fails here rather than in the tasks.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    step = block_tokens * token_bytes
    blocks = files.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("start")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                with open_to_read(path) as source:
                    data = source.read_at(step, start)
                ids = np.frombuffer(data, f"<u{token_bytes}", len(data) // token_bytes)
                first = start // token_bytes
                ends = np.flatnonzero(ids == separator) + first
                columns = [pa.array([path]), pa.array([first]), pa.array([len(ids)]), pa.array([ends])]
                yield pa.RecordBatch.from_arrays(columns, ["path", "start", "tokens", "ends"])

    scanned = saved_table(blocks.repartition("path", "start").mapInArrow(scan, SCANNED), "separators")
    return _documents(scanned)


def _documents(scanned: DataFrame) -> DataFrame:
    """Stitch the separators found in blocks to documents."""
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per block; the separators themselves stay where they are.
    carried = scanned.select("path", "start", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path",
        "start",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open_from"),
    )
    starts = F.concat(F.array("open_from"), F.transform("ends", lambda end: end + 1))
    closed = (
        scanned.join(carried, ["path", "start"])
        .select("path", "documents", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end"))))
        .select(
            "path",
            (F.col("documents") + F.col("pos")).alias("place"),
            F.col("col.start").alias("start"),
            (F.col("col.end") - F.col("col.start")).alias("n_tokens"),
            F.lit(True).alias("closed"),
        )
    )
    rest = scanned.groupBy("path").agg(
        F.sum(F.size("ends")).alias("place"),
        (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"),
        F.sum("tokens").alias("tokens"),
    )
    unfinished = rest.where("tokens > start").select(
        "path", "place", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed")
    )
    return closed.union(unfinished)
