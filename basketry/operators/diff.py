"""Positional comparison of two runs' multi-part text outputs.

Each side is one sequence of lines (files in name order, lines in file
order); positions are dense and 0-based, so equal sequences split into
files at different places compare equal.  Sides are numbered with the
distributed :func:`dense_position` and matched with a full outer join on the
position; a missing line is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ordering import dense_position
from basketry.operators.profile import one_row_join


def sequence(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
             line_col: str = "line") -> DataFrame:
    """``position, line`` of one run's lines in file then line order."""
    return dense_position(lines, [F.col(file_col), F.col(line_no_col)]).select("position", line_col)


def diff_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """``position, left, right`` wherever the two ``position, line`` sequences differ."""
    a = left.select("position", F.col("line").alias("left"))
    b = right.select("position", F.col("line").alias("right"))
    return a.join(b, "position", "full_outer").where(~F.col("left").eqNullSafe(F.col("right")))


def diff_summary(left: DataFrame, right: DataFrame, diffs: DataFrame) -> DataFrame:
    """One row: ``left_lines, right_lines, first_diff, n_diffs``."""
    lcount = left.agg(F.count(F.lit(1)).alias("left_lines"))
    rcount = right.agg(F.count(F.lit(1)).alias("right_lines"))
    dstats = diffs.agg(
        F.min("position").cast("bigint").alias("first_diff"), F.count(F.lit(1)).alias("n_diffs")
    )
    return one_row_join([lcount, rcount, dstats])
