"""Count byte-level BPE tokens with column functions and joins alone.

Texts are split into the pieces that the vocabulary merges within.  Most pieces
are tokens themselves.  Each distinct other one meets the tokens it contains in
a join; then its merges are replayed on a number whose bits are the places where
it is still cut.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import read_ranks
from basketry.session import saved_table

PIECE = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Cuts before, between and after the bytes of a piece must fit into 62 bits, so
# that the next power of two is still a positive number.
# Longer pieces count one token per byte, which is never too few.
MOST_BYTES = 61


def _vocabulary(spark: SparkSession, ranks_file: str) -> DataFrame:
    ranks = read_ranks(ranks_file)
    return spark.createDataFrame(
        pa.table({"token": pa.array(list(ranks), pa.binary()), "rank": pa.array(list(ranks.values()), pa.int32())})
    )


def _bits(first: Column, count: Column) -> Column:
    """A number with ``count`` bits set from bit ``first`` on."""
    return F.call_function("shiftleft", F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1, first)


def _merged_counts(pieces: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``piece`` and ``n_tokens`` of distinct pieces of at most `MOST_BYTES` bytes."""
    size = F.octet_length("piece")
    starts = F.explode(F.sequence(F.lit(0), size - 2)).alias("start")
    parts = (
        pieces.where(size > 1)
        .select("piece", starts)
        .select("piece", "start", F.explode(F.sequence(F.lit(2), size - F.col("start"))).alias("length"))
        .withColumn("token", F.substring("piece", F.col("start") + 1, F.col("length")))
    )
    merge = F.struct(
        "rank",
        "start",
        _bits(F.col("start") + 1, F.col("length") - 1).alias("inner"),
        _bits(F.col("start"), F.col("length") + 1).alias("span"),
    )
    # A vocabulary has a fixed size, whatever the length of the texts.
    merges = parts.join(F.broadcast(vocabulary), "token").groupBy("piece").agg(F.array_sort(F.collect_list(merge)).alias("merges"))

    def step(cuts: Column, _: Column) -> Column:
        # Two neighbours make a token if its ends are cut and one cut lies between.
        fits = lambda m: (F.bit_count(cuts.bitwiseAND(m["inner"])) == 1) & (
            cuts.bitwiseAND(m["span"] - m["inner"]) == m["span"] - m["inner"]
        )
        best = F.get(F.filter("merges", fits), F.lit(0))["inner"]
        return cuts.bitwiseAND(F.bitwise_not(F.coalesce(best, F.lit(0).cast("long"))))

    cuts = F.aggregate(F.sequence(F.lit(2), size), _bits(F.lit(0), size + 1), step)
    return merges.select("piece", (F.bit_count(cuts) - 1).alias("n_tokens"))


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def with_token_counts(df: DataFrame, text_col: str, ranks_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text_col``; null and empty texts have none.

    It replaces a column of that name; all others stay.
    """
    vocabulary = _vocabulary(df.sparkSession, ranks_file)
    tokens = F.broadcast(vocabulary.select(F.col("token").alias("piece")))

    def split_further(texts: DataFrame, *kept: Column) -> DataFrame:
        """The pieces that are no tokens themselves; most common words are."""
        pieces = texts.select(*kept, F.explode(_pieces(F.col("text"))).alias("piece"))
        return pieces.withColumn("piece", F.col("piece").cast("binary")).join(tokens, "piece", "left_anti")

    digest = lambda column: F.unhex(F.md5(F.col(column).cast("binary"))).alias("digest")
    texts = df.select(F.col(text_col).alias("text"))
    short = split_further(texts).where(F.octet_length("piece") <= MOST_BYTES).distinct()
    # Saved, so that the join below is free to split a piece that many texts share.
    merged = saved_table(_merged_counts(short, vocabulary), "piece-tokens")
    # Every piece is one token, and these are some more.
    more = (
        split_further(texts.distinct(), digest("text"))
        .join(merged, "piece", "left")
        .groupBy("digest")
        .agg(F.sum(F.coalesce("n_tokens", F.octet_length("piece")) - 1).alias("more"))
    )
    counted = F.coalesce(F.size(_pieces(F.col(text_col))), F.lit(0)) + F.coalesce("more", F.lit(0))
    return (
        df.withColumn("_digest", digest(text_col))
        .join(more.withColumnRenamed("digest", "_digest"), "_digest", "left")
        .select(*(c for c in df.columns if c != "n_tokens"), F.when(F.col(text_col).isNull(), 0).otherwise(counted).cast("long").alias("n_tokens"))
    )
