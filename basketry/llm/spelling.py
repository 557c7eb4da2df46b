"""Group the spelling variants of a corpus's words.

Words are near if one inserted, deleted or replaced character tells them apart.
Each word is led to its form, the near word that most occurrences have, if that
one is several times as common.

Near words share the first half of their letters or the last.  So all words with
equal halves meet in a tile: a set of words of bounded size with, for every
position and letter, a bitset of those that have this letter there.  A query
word goes through its letters once.  One recurrence of bitwise operations tracks
the words that agree so far, three more those that agree but for one replaced,
inserted or deleted letter; the latter two read the bitsets one position further
on or back.  All bits of a word, and all queries of a tile, move together.

Halves that many words share are cut into several tiles, and every pair of parts
meets in one, so that no task holds more than two parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import saved_table

MIN_LETTERS = 6
MIN_COUNT = 5
# A word's form occurs at least this many times as often.
COMMONER = 5
# One occurrence in this many loses a letter in the made-up misspelling of words.
TYPO_EVERY = 199
# Letters of the words in one part of a tile.
TILE_LETTERS = 32_768
# Bytes of the bitsets that one step of the recurrences works on.
STEP_BYTES = 1 << 20

RUN = "[A-Za-z\u00C0-\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_typos(doc_id: Column, run: Column, every: int = TYPO_EVERY) -> Column:
    """``run`` without one of its letters in one of ``every`` documents, picked by a checksum."""
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    place = (checksum % F.length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.length(run)))
    return F.when(checksum % every == 0, shorter).otherwise(run)


def word_counts(
    docs: DataFrame, typo_every: int | None = None, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """``word, n``: the words of all texts that are long and frequent enough.

    Words are runs of Latin letters with A-Z lower-cased; a null text has none.
    With ``typo_every``, some occurrences lose a letter (see :func:`with_typos`).
    """
    lowered = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(RUN), F.lit(0))).alias("run"))
    word = F.col("run") if typo_every is None else with_typos(F.col("doc_id"), F.col("run"), typo_every)
    return (
        runs.select(word.alias("word"))
        .where(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def tile_entries(words: DataFrame, tile_letters: int = TILE_LETTERS) -> DataFrame:
    """The tiles in which every word meets those that may be near it.

    Words of ``size`` letters meet each other and the ones with a letter more.
    Returns ``size``, ``ending`` (whether last halves are equal, not first
    ones), ``bucket`` of halves, ``parts`` of the bucket, the word's own
    ``part``, ``word`` and ``n``.
    """
    letters = F.length("word")
    met = words.select(
        "word", "n", F.explode(F.array(letters, letters - 1)).alias("size"), letters.alias("letters")
    ).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("ending"))
    # A replaced letter leaves size - 1 equal ones on its two sides, so the longer side has half of them.
    half = F.floor(F.col("size") / 2).cast("int")
    key = F.when(F.col("ending"), F.substring("word", F.col("letters") - half + 1, half)).otherwise(
        F.substring("word", F.lit(1), half)
    )
    keyed = met.select("word", "n", "size", "ending", F.xxhash64(key).alias("key"), "letters")
    # Small sets of equal halves share a bucket; on average it fills half a tile.
    sizes = keyed.groupBy("size").agg(F.ceil(F.sum("letters") / tile_letters).alias("buckets"))
    bucketed = keyed.join(sizes, "size").withColumn("bucket", F.pmod("key", "buckets")).drop("key", "buckets")
    full = bucketed.groupBy("size", "ending", "bucket").agg(F.ceil(F.sum("letters") / tile_letters).cast("int").alias("parts"))
    return bucketed.join(full, ["size", "ending", "bucket"]).select(
        "size", "ending", "bucket", "parts", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), "word", "n"
    )


NEAR_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string()]


def code_points(words: np.ndarray, width: int) -> np.ndarray:
    """Code points of ``words``, one row each, with zeros behind shorter words."""
    return words.astype(f"<U{width}").view("<u4").reshape(len(words), width)


class PositionIndex:
    """Bitsets of the words that have a letter at a position, for words of ``size`` or ``size + 1``."""

    def __init__(self, words: np.ndarray, size: int):
        points = code_points(words, size + 1)
        self.alphabet, letters = np.unique(points, return_inverse=True)
        letters = letters.reshape(points.shape)
        self.known = bitsets(np.ones(len(words), bool))
        self.longer = bitsets(points[:, size] != 0)
        # The last row is that of letters which no word has.
        self.sets = np.zeros((size + 1, len(self.alphabet) + 1, len(self.longer)), np.uint64)
        for place in range(size + 1):
            self.sets[place, :-1] = bitsets(letters[:, place] == np.arange(len(self.alphabet))[:, None])

    def letters(self, words: np.ndarray, width: int) -> np.ndarray:
        """Row of the bitsets for each letter of ``words``."""
        points = code_points(words, width)
        rows = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[rows] == points, rows, len(self.alphabet))

    def near(self, letters: np.ndarray, size: int, ending: bool) -> np.ndarray:
        """Bitsets of the words near the queries, whose ``letters`` fill their rows.

        Only words that share the query's first half count, with ``ending`` only
        the others, so that no tile finds a pair again.
        """
        sets, (count, width) = self.sets, letters.shape
        same = np.repeat(self.known[None], count, axis=0)
        one_off = np.zeros_like(same)
        replaced = np.zeros_like(same)
        begin = same
        for place in range(width):
            letter = letters[:, place]
            here = sets[place][letter]
            if width == size:
                # Longer words have one letter more in front of this one, or in front of an earlier one.
                one_off = (one_off | same) & sets[place + 1][letter]
                replaced = replaced & here | same & ~here
            else:
                # Shorter words lack this letter, or an earlier one.
                one_off = (one_off & sets[place - 1][letter] if place else one_off) | same
            same = same & here
            if place < size // 2:
                begin = same
        if width == size:
            found = replaced & ~self.longer | (one_off | same) & self.longer
        else:
            found = one_off & ~self.longer
        return found & ~begin if ending else found & begin


def bitsets(flags: np.ndarray) -> np.ndarray:
    """``flags`` along the last axis as 64-bit words, the first flag lowest."""
    short = -flags.shape[-1] % 64
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, short)])
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def near_in_tile(key: tuple, rows: pa.Table) -> pa.Table:
    """``word, near, form_n, form`` of the words with near ones among those ``held``."""
    size, ending = key[0].as_py(), key[1].as_py()
    words = np.array(rows["word"].to_pylist(), f"<U{size + 1}")
    counts, held = rows["n"].to_numpy(), rows["held"].to_numpy()
    lengths = np.char.str_len(words)
    found: list[tuple] = []
    # Words with a letter more meet no others here.
    if (lengths == size).any() and held.any():
        # The first bit of a set is then its most frequent word, of equal ones the smallest.
        order = np.lexsort((words[held], -counts[held]))
        indexed, indexed_counts = words[held][order], counts[held][order]
        index = PositionIndex(indexed, size)
        # At most so many queries at once, for steps that stay in the processor's cache.
        step = max(STEP_BYTES // (8 * len(index.known)), 1)
        for width in (size, size + 1):
            queries = words[~held & (lengths == width)]
            for start in range(0, len(queries), step):
                some = queries[start : start + step]
                near = index.near(index.letters(some, width), size, ending)
                asked = np.flatnonzero(near.any(axis=1))
                near = near[asked]
                block = (near != 0).argmax(axis=1)
                bits = near[np.arange(len(asked)), block]
                best = block * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))
                near_counts = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
                found.append((some[asked], near_counts, indexed_counts[best], indexed[best]))
    columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 4
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, NEAR_TYPES)], ["word", "near", "form_n", "form"])


def near_words(words: DataFrame, tile_letters: int = TILE_LETTERS) -> DataFrame:
    """``word, n_near, form_n, form`` of the words with a near one: their number and the most frequent."""
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tile = ["size", "ending", "bucket", "row", "column"]
    # Its part's row of tiles asks for a word, its part's column of tiles holds it in the index.
    roles = F.inline(
        F.array(
            F.struct(F.col("part").alias("row"), F.col("other").alias("column"), F.lit(False).alias("held")),
            F.struct(F.col("other").alias("row"), F.col("part").alias("column"), F.lit(True).alias("held")),
        )
    )
    found = (
        tile_entries(words, tile_letters)
        .select("*", other)
        .select("size", "ending", "bucket", "word", "n", roles)
        .groupBy(*tile)
        .applyInArrow(near_in_tile, "word string, near long, form_n long, form string")
    )
    # The most occurrences win, then the smallest word.
    best = F.min_by(F.struct("form_n", "form"), F.struct(-F.col("form_n"), F.col("form")))
    return (
        found.groupBy("word")
        .agg(F.sum("near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.form_n", "best.form")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps from ``word`` to ``form`` end, for the rows of ``forms``.

    Each round doubles the steps taken, so a chain of a thousand takes ten.
    """
    reached = saved_table(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved_table(reached.join(onward, "root", "left").select("word", "root", "further"), "roots")
        if moved.where("further is not null").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, commoner: int = COMMONER, tile_letters: int = TILE_LETTERS) -> DataFrame:
    """Lead every word to the common spelling that it varies.

    ``words`` holds distinct words with their number of occurrences ``n``; other
    columns are ignored, as are null and empty words.  Returns one row per word: ``word``,
    ``form`` (the near word with the largest ``n``, of equal ones the smallest,
    if that is at least ``commoner`` times the word's own; else null), ``root``
    (the last form on the way from form to form, the word itself without one),
    ``n``, ``n_near`` (near words) and ``form_n`` (the form's ``n`` or null).
    ``commoner`` must be above 1, so that every way ends.
    """
    if commoner <= 1:
        raise ValueError("commoner must be above 1")
    words = saved_table(words.where(F.col("word") != "").select("word", "n"), "words")
    common = F.col("form_n") >= commoner * F.col("n")
    judged = saved_table(
        words.join(near_words(words, tile_letters), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("form")).alias("form"),
            F.when(common, F.col("form_n")).alias("form_n"),
        ),
        "variants",
    )
    return judged.join(roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def documents_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the ``documents`` table in ``folder``."""
    return spelling_variants(word_counts(spark.read.parquet(f"{folder}/documents.parquet"), TYPO_EVERY))
