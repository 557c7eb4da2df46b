"""Dense 0-based positions in a global sort order, without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each row takes
its index inside its sorted partition from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33 bits), and a
tiny table of per-partition row counts, one row per partition, supplies the
offset of each partition.  The sorted rows are checkpointed first so that
both uses of them see the same ids even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import cut_lineage

_ROW_BITS = 33


def dense_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """``df`` plus a BIGINT column ``name``: the row's 0-based place in ``order``.

    Rows that tie on every sort key take adjacent places in an unspecified order.
    """
    ordered = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", _ROW_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + index).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )
