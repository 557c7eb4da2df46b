"""Display and export forms of itemsets and rules.

* report line:     ``i1 i2 ... ik: freq``
* display itemset: ``{a,b}: freq``
* display rule:    ``{a,b} => {c}: confidence``
* exported rule:   ``[a,b] =>c,confidence``

A confidence is written the way the JVM prints a double: the shortest decimal
that reads back as the same value, at least one digit after the point, and
scientific form below 0.001 (``5.0E-4``).  Spark's ``CAST(double AS STRING)``
produces exactly that form, so no Python code is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_items(items: Column, sep: str) -> Column:
    """Items of an array rendered as decimal or plain text and joined by ``sep``."""
    return F.array_join(F.transform(items, lambda x: x.cast("string")), sep)


def double_text(value: Column) -> Column:
    """A double written as the JVM writes it (``1.0``, ``0.8333333333333334``)."""
    return value.cast("string")


def display_itemset(ordered_items: Column, freq: Column) -> Column:
    """``{a,b}: freq`` with the items in the order given."""
    return F.concat(F.lit("{"), join_items(ordered_items, ","), F.lit("}: "), freq.cast("string"))


def display_rule(antecedent: Column, consequent: Column, confidence: Column) -> Column:
    """``{a,b} => {c}: confidence``."""
    return F.concat(
        F.lit("{"), join_items(antecedent, ","), F.lit("} => {"),
        consequent.cast("string"), F.lit("}: "), double_text(confidence),
    )


def export_rule(antecedent: Column, consequent: Column, confidence: Column) -> Column:
    """``[a,b] =>c,confidence``: no space after the arrow."""
    return F.concat(
        F.lit("["), join_items(antecedent, ","), F.lit("] =>"),
        consequent.cast("string"), F.lit(","), double_text(confidence),
    )
