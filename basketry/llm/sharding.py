"""Spread documents over shards with a lookup table that hardly changes.

Each shard has its own order of preference over the slots of a table of prime
size.  The shards take turns claiming their next free slot until the table is
full, so all hold nearly the same number of slots, and adding or removing a
shard moves few slots beyond those it must.  A document's key picks a slot, the
slot names the shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.session import fresh_dir

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Number of the shard that owns each slot.  ``size`` must be prime and exceed the number of shards."""
    if not 0 < len(set(shards)) == len(shards) < size:
        raise ValueError("shard names must be distinct and fewer than the slots")
    if any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    # A prime size makes every step visit all slots.
    place = [int.from_bytes(d[:8]) % size for d in digests]
    step = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    owner, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            owner[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(df: DataFrame, key: str, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row of ``df``; columns of these names are replaced.

    Equal keys go to the same shard, null keys to one of them.  The key should
    be nearly unique, such as a document id: all rows of a key stay together.
    """
    rows = list(enumerate(shards[i] for i in lookup_table(shards, size)))
    # ``size`` rows of a number and a name: small whatever the length of df.
    table = df.sparkSession.createDataFrame(rows, "slot int, shard string")
    slotted = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return slotted.join(F.broadcast(table), "slot").select(*slotted.columns, "shard")


def write_shards(df: DataFrame, key: str, folder: str, shards: Sequence[str] = SHARDS) -> None:
    """Write all of ``df`` as Parquet to the new ``folder``, one subfolder per shard.

    Files also keep each row's ``slot``, which tells what to move when shards
    change.  Adaptive execution splits shards above its advisory partition
    size, so that larger tables get more files and not longer tasks.
    """
    assign_shards(df, key, shards).hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows that `write_shards` wrote for a table of ``schema``, with the shard each one lies in."""
    kept = [f for f in schema.fields if f.name not in ("slot", "shard")]
    return spark.read.schema(StructType(kept).add("slot", "integer").add("shard", "string")).parquet(folder)


def documents_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table in ``folder`` to shards; slot and shard of every row found there."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = fresh_dir(spark, "shards")
    write_shards(docs, "doc_id", written)
    return read_shards(spark, written, docs.schema).select("doc_id", "slot", "shard")
