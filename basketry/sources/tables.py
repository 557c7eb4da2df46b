"""Baskets built from relational tables.

Each builder returns ``id, items`` with the items of a basket distinct and
ascending, and leaves out ids with no item at all.  They are plain
``join`` + ``groupBy`` plans: projections and filters reach the Parquet scan,
and ``collect_set`` removes repeats with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A brand is written 'Brand#<digits>'; the digits are the brand number.
_BRAND = r"^Brand#([0-9]+)\z"
# A word is a maximal run of ASCII letters after lower-casing.
_WORD = r"[a-z]+"


def _sets(pairs: DataFrame, id_col: str, item_col: str) -> DataFrame:
    return pairs.groupBy(id_col).agg(F.sort_array(F.collect_set(item_col)).alias("items"))


def brand_number(brand_col: str = "p_brand"):
    """The integer after 'Brand#' (NULL for any other form or an INT overflow)."""
    digits = F.regexp_extract(F.col(brand_col), _BRAND, 1)
    return F.when(F.col(brand_col).rlike(_BRAND), digits.try_cast("int"))


def order_brand_baskets(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``l_orderkey, items``: the brand numbers of each order's lines."""
    brands = part.select("p_partkey", brand_number().alias("brand")).where(F.col("brand").isNotNull())
    lines = lineitem.select("l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull())
    pairs = lines.join(brands, lines.l_partkey == brands.p_partkey).select("l_orderkey", "brand")
    return _sets(pairs, "l_orderkey", "brand")


def order_type_baskets(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``l_orderkey, items``: the distinct non-null part types of each order's lines."""
    types = part.select("p_partkey", "p_type").where(F.col("p_type").isNotNull())
    lines = lineitem.select("l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull())
    pairs = lines.join(types, lines.l_partkey == types.p_partkey).select("l_orderkey", "p_type")
    return _sets(pairs, "l_orderkey", "p_type")


def customer_brands(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``o_custkey, o_orderkey, o_orderdate, brand``: one row per line with a brand of each customer's orders."""
    brands = part.select("p_partkey", brand_number().alias("brand")).where(F.col("brand").isNotNull())
    owners = orders.select("o_orderkey", "o_custkey", "o_orderdate").where(F.col("o_custkey").isNotNull())
    lines = lineitem.select("l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull())
    return (
        lines.join(owners, lines.l_orderkey == owners.o_orderkey)
        .join(brands, lines.l_partkey == brands.p_partkey)
        .select("o_custkey", "o_orderkey", "o_orderdate", "brand")
    )


def customer_brand_baskets(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``o_custkey, items``: the brand numbers over all lines of each customer's orders."""
    return _sets(customer_brands(orders, lineitem, part), "o_custkey", "brand")


def document_word_baskets(documents: DataFrame) -> DataFrame:
    """``doc_id, items``: the distinct lower-cased ASCII words of each document.

    Rows sharing a doc_id merge into one basket; documents with NULL text or
    no word have none.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col("text")), F.lit(_WORD), 0))
    per_row = documents.where(F.col("text").isNotNull()).select("doc_id", words.alias("w"))
    return (
        per_row.where(F.size("w") > 0)
        .groupBy("doc_id")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("w")))).alias("items"))
    )


def item_row_baskets(basket_items: DataFrame) -> DataFrame:
    """``basket_id, items, n_items`` from item rows: distinct non-null codes, ascending.

    Rescans, re-sent copies, quantities and times play no part; a basket
    whose codes are all NULL is not a basket.
    """
    rows = basket_items.select("basket_id", "item_code").where(F.col("item_code").isNotNull())
    return _sets(rows, "basket_id", "item_code").withColumn("n_items", F.size("items").cast("int"))
