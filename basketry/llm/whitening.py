"""Whiten a table of embedding vectors with Spark MLlib's block matrices.

Rows are cut into blocks where they lie.  The centred vectors of a block are one
piece of a matrix spread over the cluster.  That matrix times itself, transposed,
gives the scatter of the dimensions.  This small result alone reaches Spark's
driver, which finds its eigenvectors; a second block multiplication projects
every row on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.ordering import dense_position
from basketry.session import saved_table

COMPONENTS = 8
BLOCK_ROWS = 1024
# Blocks that one task multiplies and adds up.
BLOCKS_A_TASK = 32
# Eigenvalues below this share of the largest count as zero.
FLAT = 1e-12


class Whitening(NamedTuple):
    """Whitened rows, and the figures of the fit."""

    rows: DataFrame  # the input's columns and whitened ARRAY<DOUBLE>, one entry per component
    n: int
    sums: list  # of each dimension; exact for whole numbers
    explained: list[float | None]  # share of the total variance per component


def row_blocks(table: DataFrame, vector: str) -> DataFrame:
    """Up to ``BLOCK_ROWS`` rows of ``table`` in one, with their vectors side by side.

    Returns ``width`` (length of the vectors), ``n`` rows, ``sums`` of each
    dimension, ``entries`` (bytes of 64-bit floats) and the ``rows``.  Rows
    whose vector is null or empty, or holds nulls, NaN or infinities, are left out.
    """
    whole = isinstance(table.schema[vector].dataType.elementType, T.IntegralType)
    kind = "bigint" if whole else "double"
    block_rows = BLOCK_ROWS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                widths = pc.fill_null(pc.list_value_length(part.column("vector")), 0).to_numpy()
                flat = part.column("vector").flatten()
                known = pc.fill_null(pc.is_finite(flat), False).to_numpy(zero_copy_only=False)
                usable = widths > 0
                usable[np.repeat(np.arange(len(widths)), widths)[~known]] = False
                numbers, starts = pc.fill_null(flat, 0).to_numpy(), np.cumsum(widths) - widths
                for width in np.unique(widths[usable]):
                    chosen = np.flatnonzero(usable & (widths == width))
                    entries = numbers[starts[chosen, None] + np.arange(width)]
                    rows = part.column("row").take(pa.array(chosen))
                    columns = [
                        pa.array([width], pa.int32()),
                        pa.array([len(chosen)], pa.int64()),
                        pa.array([entries.sum(axis=0)]),
                        pa.array([entries.astype("<f8").tobytes()], pa.binary()),
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["width", "n", "sums", "entries", "rows"])

    row = F.struct(*(F.col(f"`{c}`") for c in table.columns))
    given = table.select(row.alias("row"), F.col(f"`{vector}`").cast(f"array<{kind}>").alias("vector"))
    schema = f"width int, n long, sums array<{kind}>, entries binary"
    return given.mapInArrow(cut, T.StructType.fromDDL(schema).add("rows", T.ArrayType(given.schema["row"].dataType)))


def centred_matrix(blocks: DataFrame, means: np.ndarray, count: int) -> BlockMatrix:
    """The matrix of all vectors less ``means``; blocks that are not full end in rows of zeros."""
    block_rows = BLOCK_ROWS

    def piece(row: T.Row) -> tuple:
        values = np.zeros((block_rows, len(means)))
        values[: row.n] = np.frombuffer(row.entries, "<f8").reshape(row.n, -1) - means
        return (row.block, 0), DenseMatrix(*values.shape, values.ravel(order="F"))

    pieces = blocks.select("block", "n", "entries").rdd.map(piece)
    # Each multiplication reads the matrix three times.
    return BlockMatrix(pieces, block_rows, len(means), count * block_rows, len(means)).persist(StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of the transposed ``matrix`` with itself, which is as small as a row is wide."""
    parts = -(-matrix.numRowBlocks // BLOCKS_A_TASK)
    # Only the JVM's own multiply takes the number of parts to sum over;
    # with one part, a single task would get all rows.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, weights: np.ndarray, spark: SparkSession) -> DataFrame:
    """``block, whitened``: the rows of each block of ``matrix`` times ``weights``."""
    right = DenseMatrix(*weights.shape, weights.ravel(order="F"))
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), right)], 1), *weights.shape)
    rows = matrix.multiply(right).blocks.map(lambda b: (b[0][0], b[1].toArray().tolist()))
    return spark.createDataFrame(rows, "block long, whitened array<array<double>>", verifySchema=False)


def whiten(table: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Project the vectors of ``table`` on their principal components, each scaled to variance one.

    The rows keep all their columns and get ``whitened``, with one number for
    each component, the one of largest variance first; it replaces a column of
    that name.  There are at most as many components as dimensions; one without
    variance gives null.  Rows are left out if their vector is null or empty,
    holds nulls, NaN or infinities, or differs in length from most (of equally
    common lengths the largest stays).  Repeated rows stay and count each.  An
    empty table has no rows.

    Vectors may have some thousand dimensions: the square of that number is
    held in memory.
    """
    spark = table.sparkSession
    table = table.drop("whitened")
    blocks = saved_table(row_blocks(table, vector).withColumn("id", F.monotonically_increasing_id()), "vectors")
    width = blocks.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if not width:
        return Whitening(table.limit(0).withColumn("whitened", F.array().cast("array<double>")), 0, [], [])
    blocks, n = blocks.where(F.col("width") == width["width"]), width["n"]
    totals = blocks.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum"))
    sums = [r["sum"] for r in totals.orderBy("at").collect()]
    # One row for each block: multiplication deals them out by dense numbers.
    numbers = dense_position(blocks.select("id"), ["id"], "block")
    blocks = blocks.join(numbers, "id")
    matrix = centred_matrix(blocks, np.array([s / n for s in sums]), numbers.count())
    covariance = scatter(matrix) / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    largest = np.argsort(-values)[:components]
    values, vectors = values[largest], vectors[:, largest]
    varied = values > max(values[0], 0) * FLAT
    weights = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1)), 0)
    known = F.lit([bool(v) for v in varied])
    total = float(np.trace(covariance))
    # Zeros that filled a block up have no row.
    whole = (
        blocks.select("block", "rows")
        .join(projected(matrix, weights, spark), "block")
        .select(F.inline(F.arrays_zip("rows", "whitened")))
        .where(F.col("rows").isNotNull())
        .select("rows.*", F.zip_with("whitened", known, lambda value, k: F.when(k, value)).alias("whitened"))
    )
    return Whitening(whole, n, sums, [max(float(v), 0.0) / total if total > 0 else None for v in values])


def identity_error(rows: DataFrame, components: int) -> float | None:
    """Largest entry of the covariance of ``whitened`` minus the identity matrix, null without any."""
    at = [F.col("whitened")[i] for i in range(components)]
    errors = [
        F.abs(F.covar_pop(at[i], at[j]) - int(i == j)).alias(f"e{i}_{j}") for i in range(components) for j in range(i + 1)
    ]
    known = [e for e in rows.agg(*errors).first() if e is not None]
    return max(known, default=None)


# Entries become whole numbers in steps of 1 / 1024, moved far from zero.
STEPS, OFFSET = 1024, 100_000
# Larger numbers than this are held at it, so that sums of billions of rows fit.
LARGEST_ENTRY = float(1 << 30)


def whole_numbers(vector: Column) -> Column:
    """The entries of ``vector`` in steps of 1 / ``STEPS``, rounded down, plus ``OFFSET``; null for no finite number."""
    limit = F.lit(LARGEST_ENTRY)

    def step(entry: Column) -> Column:
        scaled = entry.cast("double") * STEPS
        held = F.greatest(F.least(scaled, limit), -limit)
        return F.when(F.abs(scaled) < float("inf"), F.floor(held) + OFFSET)

    return F.transform(vector, step)


def deviation(vector: Column, n: int, sums: list[int]) -> Column:
    """Squared distance between ``n`` times ``vector`` and ``sums``, in exact whole numbers."""
    apart = F.zip_with(vector, F.lit(sums).cast("array<long>"), lambda c, s: (n * c - s).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda sum_, d: (sum_ + d * d).cast("decimal(38,0)"))


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of the ``embeddings`` table in ``folder``, one row for each vector and component.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (vectors in the fit),
    ``deviation`` (of the vector, times ``n``, from the sum of all; null where it
    exceeds 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the result is
    from the identity matrix).
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    fit = whiten(table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), "vector")
    far = deviation(F.col("vector"), fit.n, fit.sums).try_cast("long")
    rows = saved_table(fit.rows.select("vec_id", far.alias("deviation"), "whitened"), "whitened")
    error = identity_error(rows, len(fit.explained)) if fit.explained else None
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(fit.explained).cast("array<double>")[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
