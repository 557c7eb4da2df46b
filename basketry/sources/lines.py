"""Raw basket and user lines: parse, validate, quarantine.

Input is a DataFrame of text lines with an id column (``line_id`` for basket
files, ``user_no`` for user files).  Each line is classified once; valid rows
become baskets or users and the others go to a quarantine with their reason.
All of it is narrow, per-row work: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import parse_int_tokens, strip_controls, well_formed

MALFORMED = "malformed"
REPEATED_ITEM = "repeated_item"


def _classified(lines: DataFrame, line_col: str = "line") -> DataFrame:
    stripped = strip_controls(F.col(line_col))
    return (
        lines.withColumn("_stripped", stripped)
        .withColumn("_parsed", parse_int_tokens(F.col("_stripped")))
        .withColumn("_ok", well_formed(F.col("_stripped"), F.col("_parsed")))
    )


def _basket_reason() -> Column:
    return (
        F.when(~F.col("_ok"), F.lit(MALFORMED))
        .when(F.size(F.array_distinct("_parsed")) != F.size("_parsed"), F.lit(REPEATED_ITEM))
    )


def read_baskets(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Valid baskets: ``id, items`` (integers in line order) and ``n_items``.

    A valid basket is a well-formed line that names no integer twice.
    Identical lines stay separate baskets.
    """
    return (
        _classified(lines, line_col)
        .where(_basket_reason().isNull())
        .select(id_col, F.col("_parsed").alias("items"), F.size("_parsed").alias("n_items"))
    )


def validate_baskets(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line that is not a valid basket, unchanged, with ``reason``.

    ``reason`` is ``malformed`` or ``repeated_item``; every input row lands in
    exactly one of :func:`read_baskets` and this output.
    """
    return (
        _classified(lines, line_col)
        .withColumn("reason", _basket_reason())
        .where(F.col("reason").isNotNull())
        .drop("_stripped", "_parsed", "_ok")
    )


def read_users(lines: DataFrame, id_col: str = "user_no", line_col: str = "line") -> DataFrame:
    """Well-formed user lines as sets: ``id, items`` (distinct, ascending), ``n_items``.

    Repeated integers collapse silently; identical lines stay separate users.
    """
    items = F.sort_array(F.array_distinct("_parsed"))
    return (
        _classified(lines, line_col)
        .where(F.col("_ok"))
        .select(id_col, items.alias("items"))
        .withColumn("n_items", F.size("items"))
    )


def validate_users(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every malformed user line, unchanged, with ``reason`` = ``malformed``."""
    return (
        _classified(lines, line_col)
        .where(~F.col("_ok"))
        .withColumn("reason", F.lit(MALFORMED))
        .drop("_stripped", "_parsed", "_ok")
    )


def well_formed_lines(lines: DataFrame, id_col: str, line_col: str = "line") -> DataFrame:
    """Well-formed lines with their integer tokens in line order, repeats kept."""
    return (
        _classified(lines, line_col)
        .where(F.col("_ok"))
        .select(id_col, F.col("_parsed").alias("items"))
    )
