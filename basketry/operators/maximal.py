"""Maximal frequent itemsets: those that no larger frequent set contains.

Where a few dozen items are frequent in long baskets, the frequent sets run into
millions while the maximal ones, which imply all others, are few.  So the search
must not list the former.  It looks ahead: if a set and everything that may still
join it are frequent together, that one set stands for all below it.

The baskets lie over the cluster as blocks of bitmaps, one for each frequent
item with a bit for every basket.  Spark's driver proposes sets, a bounded number
at a time, every block counts all of them with bitwise operations, and Spark
adds the counts up.  What the driver holds depends on the number of maximal
sets, not on that of baskets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import INLINE_ITEMS_LIMIT, frequent_items, min_count_for

# Baskets in one block of bitmaps.
BLOCK_BASKETS = 1 << 16
# Counts that a task returns at once.
COUNTS_AT_ONCE = 1 << 19


class Node(NamedTuple):
    """A set under search, as bits over the frequent items, and what may still join it."""

    head: int
    tail: int
    freq: int


def item_bitmaps(baskets: DataFrame, frequent: list) -> DataFrame:
    """``bits``: for up to ``BLOCK_BASKETS`` baskets, a bitmap of each frequent item, one after another."""
    known = pa.array(frequent)
    block_baskets = BLOCK_BASKETS

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filled = np.zeros((len(known), block_baskets), bool), 0
        for batch in batches:
            for start in range(0, batch.num_rows, block_baskets):
                part = batch.column("items").slice(start, block_baskets)
                if filled + len(part) > block_baskets:
                    yield packed(block)
                    block[:], filled = False, 0
                item = pc.index_in(part.flatten(), known.cast(part.type.value_type))
                basket = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(part), 0).to_numpy())
                held = item.is_valid().to_numpy(zero_copy_only=False)
                block[item.drop_null().to_numpy(), filled + basket[held]] = True
                filled += len(part)
        if filled:
            yield packed(block)

    def packed(block: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([np.packbits(block, axis=1).tobytes()], pa.binary())], ["bits"])

    return baskets.select("items").mapInArrow(draw, "bits binary")


def members(mask: int) -> list[int]:
    """Places of the bits that are on in ``mask``."""
    return [place for place, bit in enumerate(reversed(bin(mask)[2:])) if bit == "1"]


def counts_of(blocks: DataFrame, nodes: list[Node], width: int) -> np.ndarray:
    """Baskets that hold each node's head with each item, and in the last column with its whole tail."""
    asked = [(members(n.head), members(n.tail)) for n in nodes]

    def count(rows: Iterator) -> Iterator[np.ndarray]:
        found = np.zeros((len(asked), width + 1), np.int64)
        for row in rows:
            bits = np.frombuffer(row.bits, np.uint64).reshape(width, -1)
            everything = np.full(bits.shape[1], np.uint64(0xFFFFFFFFFFFFFFFF))
            for place, (head, tail) in enumerate(asked):
                held = np.bitwise_and.reduce(bits[head], axis=0) if head else everything
                joined = bits[tail] & held
                found[place, tail] += np.bitwise_count(joined).sum(axis=1, dtype=np.int64)
                found[place, width] += int(np.bitwise_count(np.bitwise_and.reduce(joined, axis=0)).sum())
        yield found

    return blocks.rdd.mapPartitions(count).treeReduce(np.add)


class FoundSets:
    """Frequent sets none of which need be searched again, with their counts.

    For each item, a bitmap shows the sets that hold it.
    """

    def __init__(self, width: int):
        self.freqs: dict[int, int] = {}
        self.flags = np.zeros((width, 0), bool)
        self.bits = np.packbits(self.flags, axis=1)

    def holders(self, mask: int) -> int:
        """Number of found sets that contain the set ``mask``, itself included."""
        return int(np.bitwise_count(np.bitwise_and.reduce(self.bits[members(mask)], axis=0)).sum())

    def add(self, sets: dict[int, int]) -> None:
        new = np.zeros((len(self.flags), len(sets.keys() - self.freqs.keys())), bool)
        for place, mask in enumerate(sets.keys() - self.freqs.keys()):
            new[members(mask), place] = True
        self.freqs.update(sets)
        self.flags = np.concatenate([self.flags, new], axis=1)
        self.bits = np.packbits(self.flags, axis=1)


def _children(node: Node, counts: np.ndarray, threshold: int) -> list[Node]:
    """The sets to search next; none if no item can join the node's head."""
    joins = sorted((int(counts[i]), i) for i in members(node.tail) if counts[i] >= threshold)
    # An item held by all baskets of the head belongs to every maximal set below it.
    always = sum(1 << i for freq, i in joins if freq == node.freq)
    joins = [(freq, i) for freq, i in joins if freq < node.freq]
    if not joins:
        return [Node(node.head | always, 0, node.freq)]
    # The rarest items come first: they leave the long tails to sets that die soon.
    later, children = 0, []
    for freq, i in reversed(joins):
        children.append(Node(node.head | always | 1 << i, later, freq))
        later |= 1 << i
    return children


def maximal_itemsets(baskets: DataFrame, min_support: float, items: str = "items") -> DataFrame:
    """``items, freq``: every maximal frequent set of ``baskets``, its items ascending, with its exact count.

    A set is frequent if at least ``ceil(min_support * n)`` of the ``n`` baskets
    hold it, one at least; baskets must not repeat an item, null ones don't
    count.  Any frequent set lies within one of these.
    """
    data = baskets.where(F.col(items).isNotNull()).select(F.col(items).alias("items"))
    n = data.count()
    threshold = max(min_count_for(min_support, n), 1)
    singles = frequent_items(data, threshold).orderBy("item").collect()
    schema = f"items {data.schema['items'].dataType.simpleString()}, freq bigint"
    if not singles:
        return data.sparkSession.createDataFrame([], schema)
    if len(singles) > INLINE_ITEMS_LIMIT:
        raise ValueError(f"{len(singles)} items are frequent, more than {INLINE_ITEMS_LIMIT}: raise min_support")
    names, width = [r["item"] for r in singles], len(singles)
    blocks = item_bitmaps(data, names).persist(StorageLevel.MEMORY_AND_DISK)
    found = FoundSets(width)
    open_nodes, at_once = [Node(0, (1 << width) - 1, n)], max(COUNTS_AT_ONCE // (width + 1), 1)
    while open_nodes:
        # The newest nodes are the deepest: they soon give sets that make others needless.
        nodes, open_nodes = open_nodes[-at_once:], open_nodes[:-at_once]
        nodes = [n for n in nodes if not found.holders(n.head | n.tail)]
        done = {n.head: n.freq for n in nodes if not n.tail}
        nodes = [n for n in nodes if n.tail]
        if nodes:
            for node, counts in zip(nodes, counts_of(blocks, nodes, width)):
                if counts[width] >= threshold:
                    done[node.head | node.tail] = int(counts[width])
                else:
                    open_nodes += _children(node, counts, threshold)
        found.add(done)
    blocks.unpersist()
    rows = [([names[i] for i in members(mask)], freq) for mask, freq in found.freqs.items() if found.holders(mask) == 1]
    return data.sparkSession.createDataFrame(rows, schema)
