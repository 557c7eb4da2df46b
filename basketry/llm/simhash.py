"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits.  Two fingerprints are linked when they differ in at
most ``max_bits`` bits, and linked documents form components.

Candidates come from an embedding: a fingerprint is mapped to the bit counts
of its 32 two-bit segments.  The Manhattan distance of two embeddings never
exceeds the number of differing bits, so all links lie within Manhattan
distance ``max_bits``.  The segments are dealt into ``groups`` coordinate
groups; points within that distance differ in at most ``max_bits`` groups and
therefore share a unit grid cell in at least one choice of the remaining
``groups - max_bits`` groups.  The range join is thus an exact join on grid
cells, and members of a cell are compared bit by bit.

The join works on distinct fingerprints: copies never meet in it.  Only a
spanning forest of each cell's links leaves a task, and a crowded cell is cut
into chunks whose pairs are compared in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from basketry.llm.batches import map_columns
from basketry.llm.components import connected_components
from basketry.session import saved_table

SHINGLE_WORDS = 4
MAX_BITS = 4
# More groups make cells more selective and cost more cell rows per
# fingerprint: 7 groups give 35 rows, 8 give 70, 10 give 210.
GROUPS = 8
SEGMENTS = 32
CHUNK_MEMBERS = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is set if it is set in over half the shingle hashes.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    A text of fewer words than a shingle counts as one shingle; a text without
    words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = max(len(words) - shingle_words, 0)
    starts = [0, *ends[:last].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts, stops)), np.uint64, last + 1)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``, as an unsigned 64-bit integer."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096, None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``id`` and signed 64-bit ``fp`` of every row of ``docs``, null texts included."""

    def compute(texts: list) -> list[pa.Array]:
        made = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return [pa.array(made.view(np.int64))]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_columns(rows, ["text"], [StructField("fp", LongType())], compute)


def _cells(max_bits: int, groups: int) -> Column:
    """Array of the grid cells of ``fp``, one for each choice of coordinate groups."""
    low = f"{0x5555555555555555}L"
    # Bit counts of the two-bit segments, packed where the segments lie: the
    # sum of a segment's two bits, written with bit operations alone.
    even, odd = f"(fp & {low})", f"(shiftrightunsigned(fp, 1) & {low})"
    counts = F.expr(f"({even} ^ {odd}) | shiftleft({even} & {odd}, 1)")
    cells = []
    for number, chosen in enumerate(combinations(range(groups), groups - max_bits)):
        mask = sum(3 << (2 * s) for s in range(SEGMENTS) if s % groups in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.xxhash64(F.lit(number), counts.bitwiseAND(F.lit(signed))))
    return F.array(*cells)


def close_pairs(
    fps: DataFrame, max_bits: int = MAX_BITS, groups: int = GROUPS, chunk_members: int = CHUNK_MEMBERS
) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``fps`` holds distinct values in the column ``fp``.  Every returned pair is
    a true link, and any two linked fingerprints are joined by a path of them.
    """
    if not max_bits < groups <= SEGMENTS:
        raise ValueError(f"groups must lie between {max_bits + 1} and {SEGMENTS}")
    members = fps.select("fp", F.explode(_cells(max_bits, groups)).alias("cell"))
    crowded = members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / chunk_members).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    units = (
        # Spark takes the cell rows for as few bytes as the fingerprints they come
        # from; without the hint it may broadcast all of them through its driver.
        members.hint("merge").join(crowded, "cell")
        .select("fp", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("fp", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    )
    return (
        units.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(lambda batches: _linked(batches, max_bits), "a long, b long")
        .distinct()
    )


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each unit of rows that come sorted by unit."""
    fp = unit = np.zeros(0, np.int64)
    for batch in batches:
        fp = np.concatenate([fp, batch.column("fp").to_numpy()])
        unit = np.concatenate([unit, batch.column("unit").to_numpy()])
        # The last unit may go on in the next batch.
        done = int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
        if done:
            yield _unit_links(fp[:done].view(np.uint64), unit[:done], max_bits)
            fp, unit = fp[done:], unit[done:]
    if len(fp):
        yield _unit_links(fp.view(np.uint64), unit, max_bits)


SMALL_UNIT = 8


def _unit_links(fp: np.ndarray, unit: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Compare the members of small units at fixed offsets, those of large ones by search."""
    starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
    sizes = np.diff(np.r_[starts, len(unit)])
    links = [(fp[:0], fp[:0])]
    small = np.repeat(sizes <= SMALL_UNIT, sizes)
    few, few_unit = fp[small], unit[small]
    for gap in range(1, SMALL_UNIT):
        a, b = few[:-gap], few[gap:]
        near = (few_unit[:-gap] == few_unit[gap:]) & (np.bitwise_count(a ^ b) <= max_bits)
        links.append((a[near], b[near]))
    for start, size in zip(starts[sizes > SMALL_UNIT], sizes[sizes > SMALL_UNIT]):
        links += _spanning_links(fp[start : start + size], max_bits)
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _spanning_links(fp: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest: a search that compares each member only with
    those not reached yet, which soon are few in a dense group."""
    links, left, frontier = [], fp, []
    while len(left):
        if not frontier:
            frontier, left = [left[:1]], left[1:]
        found = frontier.pop()
        for one in found:
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                links.append((np.full(len(reached), one), reached))
                frontier.append(reached)
    return links


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    groups: int = GROUPS,
) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lower-case hex digits) and ``component_id``, the smallest id among the
    documents reachable over links, the document itself included.  Null and
    empty texts have fingerprint zero and are linked like any other.  A null
    id stays null and never names a component that has another id.  Rows that
    repeat an id are separate rows.  Other columns of ``docs`` are ignored; an
    empty table gives no rows.
    """
    marked = saved_table(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = saved_table(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(close_pairs(nodes, max_bits, groups), "a", "b")
    # As the fingerprints grow with the documents, no join may broadcast them through Spark's driver.
    grouped = nodes.hint("merge").join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.hint("merge").join(least, "component").select("fp", "component_id")
    return marked.hint("merge").join(named, "fp").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
