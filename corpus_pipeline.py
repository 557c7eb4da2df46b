"""Turn a table of raw documents into token ids for training.

The stages drop toxic documents, then poor ones, then near copies, then those
that hold benchmark passages, and encode what is left.  Each works on all that
the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import ranks_path, tokenized
from basketry.llm.decontaminate import contaminated
from basketry.llm.quality import quality
from basketry.llm.simhash import near_duplicates
from basketry.llm.toxicity import toxicity
from basketry.session import saved_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the toxicity model, learnt from ``labels``, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity(docs, labels, carry=True).where("predicted = 0").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules; null and very short texts don't."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality(docs, labels, carry=True).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold most of a ``benchmark`` item; rows without an id stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text they decode to."""
    return tokenized(docs, ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, saving each one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
