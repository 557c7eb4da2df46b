"""Find documents that hold passages of benchmark items, also in another order.

Greedy string tiling covers an item with the longest passages it shares with a
document.  Documents and items first meet on seeds: hashes of ``min_match``
consecutive words, taken by a running hash.  From each seed of a pair the match
grows to its full length, then the longest matches that do not overlap are
marked one after the other.  The share of the item's words that end up marked
is its coverage; moving its sentences around does not lower it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.batches import SLICE_ROWS
from basketry.llm.hashing import window_hashes, word_hashes

MIN_MATCH = 5
COVERAGE = 0.5
# Characters of benchmark text that are broadcast at once; a larger benchmark
# takes several passes over the documents.
BLOCK_CHARS = 64_000_000
# Pairs of equal seeds that are held at once.  Texts and items that repeat a few
# words over and over have far more; they are joined to runs part by part.
PAIRS_AT_ONCE = 2_000_000


class SeedIndex:
    """Word hashes of benchmark items and where each of their seeds stands."""

    def __init__(self, items: list[tuple[int | None, str | None]], min_match: int):
        self.min_match = min_match
        self.ids = [i for i, _ in items]
        self.words = [word_hashes(t) for _, t in items]
        # An item shorter than a seed is one seed of its own length.
        self.short = {}
        seeds, owners, places = [], [], []
        for number, words in enumerate(self.words):
            if 0 < len(words) < min_match:
                self.short.setdefault(len(words), {}).setdefault(int(window_hashes(words, len(words))[0]), []).append(number)
            found = window_hashes(words, min_match)
            seeds.append(found)
            owners.append(np.full(len(found), number))
            places.append(np.arange(len(found)))
        seeds, owners, places = (np.concatenate([np.zeros(0, d), *x]) for d, x in ((np.uint64, seeds), (np.int64, owners), (np.int64, places)))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.places = seeds[order], owners[order], places[order]
        # One bit per possible value of a seed's top 20 bits: most windows of a document end here.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(seeds >> np.uint64(44)).astype(np.int64)] = True

    def matches(self, text: str | None, pairs_at_once: int = PAIRS_AT_ONCE) -> Iterator[tuple[int | None, int, int, int]]:
        """Item id, marked words, item words and tiles for each item that shares a seed with ``text``."""
        words = word_hashes(text)
        for size, known in self.short.items():
            for seed in np.unique(window_hashes(words, size)).tolist():
                for number in known.get(seed, ()):
                    yield self.ids[number], size, size, 1
        windows = window_hashes(words, self.min_match)
        at = np.flatnonzero(self.seen[(windows >> np.uint64(44)).astype(np.int64)])
        low, high = (np.searchsorted(self.seeds, windows[at], side) for side in ("left", "right"))
        hit = high > low
        if not hit.any():
            return
        owners, text_at, item_at, seeds = self._runs(at[hit], low[hit], (high - low)[hit], pairs_at_once)
        borders = np.flatnonzero(np.diff(owners)) + 1
        for first, last in zip([0, *borders], [*borders, len(owners)]):
            number, own = owners[first], slice(first, last)
            size = len(self.words[number])
            tiles = greedy_tiles(text_at[own], item_at[own], seeds[own] + self.min_match - 1, size, self.min_match)
            yield self.ids[number], sum(n for _, _, n in tiles), size, len(tiles)

    def _runs(self, at: np.ndarray, low: np.ndarray, hits: np.ndarray, pairs_at_once: int) -> list[np.ndarray]:
        """Runs of seeds that the text has at ``at`` and items have at ``hits`` index entries from ``low`` on."""
        parts = []
        cuts = np.flatnonzero(np.diff(np.cumsum(hits) // pairs_at_once)) + 1
        for a, l, n in zip(*(np.split(x, cuts) for x in (at, low, hits))):
            # All pairs of a place in the text and an equal seed of an item.
            entry = np.repeat(l - np.cumsum(n) + n, n) + np.arange(n.sum())
            parts.append(joined_runs(self.owners[entry], np.repeat(a, n), self.places[entry], np.ones(len(entry), np.int64)))
        return joined_runs(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]


def joined_runs(owners: np.ndarray, text_at: np.ndarray, item_at: np.ndarray, seeds: np.ndarray) -> list[np.ndarray]:
    """Join runs of ``seeds`` seeds that follow each other in the text and in the item; sorted by owner."""
    order = np.lexsort((text_at, text_at - item_at, owners))
    owners, text_at, item_at, seeds = (x[order] for x in (owners, text_at, item_at, seeds))
    follows = (
        (owners[1:] == owners[:-1])
        & (text_at[1:] == text_at[:-1] + seeds[:-1])
        & (item_at[1:] == item_at[:-1] + seeds[:-1])
    )
    first = np.flatnonzero(np.r_[True, ~follows])
    return [owners[first], text_at[first], item_at[first], np.add.reduceat(seeds, first)]


def greedy_tiles(
    text_at: np.ndarray, item_at: np.ndarray, sizes: np.ndarray, item_words: int, min_match: int
) -> list[tuple[int, int, int]]:
    """Longest matches that overlap neither in the text nor in the item.

    Takes the places and sizes of all matches and returns (place in the text,
    place in the item, words).  A match that is partly covered keeps the rest
    if it is long enough.
    """
    open_matches = sorted(zip((-sizes).tolist(), text_at.tolist(), item_at.tolist()), reverse=True)
    in_text: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    # No further match fits once the item has fewer free words than that.
    while open_matches and item_words - len(in_item) >= min_match:
        size, text, item = open_matches.pop()
        free = [text + k not in in_text and item + k not in in_item for k in range(-size)]
        if all(free):
            tiles.append((text, item, -size))
            in_text.update(range(text, text - size))
            in_item.update(range(item, item - size))
            continue
        # Put the uncovered parts back in their place among the other matches.
        k = 0
        while k < len(free):
            stop = k
            while stop < len(free) and free[stop]:
                stop += 1
            if stop - k >= min_match:
                _insert(open_matches, (k - stop, text + k, item + k))
            k = stop + 1
    return tiles


def _insert(matches: list[tuple[int, int, int]], match: tuple[int, int, int]) -> None:
    """Insert into a list in descending order."""
    low, high = 0, len(matches)
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if matches[middle] > match else (low, middle)
    matches.insert(low, match)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str | None]]]:
    """The items of ``benchmark`` in lists of bounded text length, partition by partition."""
    block, chars = [], 0
    for row in benchmark.select("item_id", F.col("text").cast("string")).toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1] or "")
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    yield block


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    coverage: float = COVERAGE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Documents that cover at least ``coverage`` of the words of a benchmark item.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``matched_words``, ``item_words``, ``tiles`` and ``coverage``.  Words are
    compared without case and punctuation.  An item of fewer than
    ``min_match`` words must occur whole.  Null or empty texts and items match
    nothing; repeated rows are reported each; other columns are ignored.
    """
    found = None
    for items in _blocks(benchmark, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(SeedIndex(items, min_match))
        rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
            _finder(shared, coverage),
            "doc_id long, item_id long, matched_words long, item_words long, tiles long, coverage double",
        )
        found = rows if found is None else found.union(rows)
    return found


def _finder(shared, coverage: float):
    names = ["doc_id", "item_id", "matched_words", "item_words", "tiles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = [
                    (doc_id, *match, match[1] / match[2])
                    for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text")))
                    for match in shared.value.matches(text)
                    if match[1] >= coverage * match[2]
                ]
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.float64())],
                    [*names, "coverage"],
                )

    return run


def documents_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in ``folder`` that hold items of its ``benchmark`` table."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
