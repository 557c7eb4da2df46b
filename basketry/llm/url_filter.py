"""Judge URLs by host and path rules, all rules at once.

A rule is an address such as ``example.org/en/``.  It fits its host with all
subdomains, and the paths that start with its own; without a slash it fits
every path.  ``*`` stands for any run of characters and ``?`` for one, neither
beyond the end of the host.

All rules together form one automaton.  Each character of a rule has a bit, and
a bit is on while the URL read so far fits the rule up to there.  One step moves
the bits of all rules, packed in 64-bit words, for a few hundred URLs at a time.
The rules are laid out by rank, so the first rule that fits is the lowest bit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from basketry.llm.batches import map_columns


class UrlRule(NamedTuple):
    verdict: str
    address: str

    @property
    def plain(self) -> bool:
        """Whether the rule holds no wildcard."""
        return not set("*?") & set(self.address)


# Regions and sections of a crawl; the longest address that fits decides.
CRAWL_RULES = [
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
]

# Kinds of sites that no training text should come from.
UNWANTED_SITES = [
    UrlRule("block", address)
    for address in (
        "*casino*",
        "*-bets.*",
        "*poker*",
        "*-pills.*",
        "*viagra*",
        "adult-*",
        "*porn*",
        "*xxx*",
        "*spam*",
        "ads-*",
    )
]

# Stands between host and path; no character has this number.
END_OF_HOST = 0x110000
ANY_RUN, ANY_ONE = object(), object()


def ranked(rules: Sequence[UrlRule]) -> list[UrlRule]:
    """``rules`` by rank: plain ones first, then longer, blocking and smaller addresses."""
    return sorted(rules, key=lambda r: (not r.plain, -len(r.address), r.verdict != "block", r.address))


def tokens(address: str) -> list:
    """What a URL, written as a dot, host, end of host and path, must hold to fit ``address``."""
    wild = {"*": ANY_RUN, "?": ANY_ONE}
    host, slash, path = address.partition("/")
    host_tokens = [wild.get(c, ord(c)) for c in host]
    path_tokens = [wild.get(c, ord(c)) for c in slash + path]
    return [ANY_RUN, ord("."), *host_tokens, END_OF_HOST, *path_tokens, ANY_RUN]


class Automaton:
    """The bit masks of a list of rules; earlier rules win."""

    def __init__(self, rules: Sequence[UrlRule]):
        parts = [tokens(rule.address) for rule in rules]
        known = {t for part in parts for t in part if isinstance(t, int)}
        # Characters that no rule names share the last row of the masks.
        self.alphabet = np.array(sorted(known | {END_OF_HOST}), np.uint32)
        rows = len(self.alphabet) + 1
        size = sum(1 + sum(t is not ANY_RUN for t in part) for part in parts)
        enter = np.zeros((rows, size), bool)
        stay, start, final = (np.zeros(size, bool) for _ in range(3))
        ends, bit = [], -1
        for part in parts:
            bit += 1
            start[bit] = True
            for token in part:
                if token is ANY_RUN:
                    stay[bit] = True
                    continue
                bit += 1
                if token is ANY_ONE:
                    enter[:, bit] = True
                    enter[rows - 2, bit] = False
                else:
                    enter[np.searchsorted(self.alphabet, token), bit] = True
            final[bit] = True
            ends.append(bit)
        self.ends = np.array(ends, np.int64)
        self.enter, self.stay, self.start, self.final = map(packed, (enter, stay, start, final))
        # No run of characters goes on beyond the end of the host.
        self.stay = np.repeat(self.stay[None], rows, axis=0)
        self.stay[rows - 2] = 0

    def first_fit(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """Place of the first rule that fits each URL, -1 for none."""
        sizes = np.array([len(h) + len(p) + 2 for h, p in zip(hosts, paths)], np.int64)
        symbols = self.symbols(hosts, paths)
        starts = np.cumsum(sizes) - sizes
        # With the longest URLs first, those not yet read to their end are always the first rows.
        order = np.argsort(-sizes, kind="stable")
        starts = starts[order]
        unread = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.repeat(self.start[None], len(sizes), axis=0)
        for place, rows in enumerate(unread):
            symbol = symbols[starts[:rows] + place]
            now = state[:rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:rows] = moved & self.enter[symbol] | now & self.stay[symbol]
        found = np.full(len(sizes), -1, np.int64)
        fits = state & self.final
        rows = np.flatnonzero(fits.any(axis=1))
        word = (fits[rows] != 0).argmax(axis=1)
        bits = fits[rows, word]
        lowest = np.bitwise_count((bits & -bits) - np.uint64(1))
        found[order[rows]] = np.searchsorted(self.ends, word * 64 + lowest)
        return found

    def symbols(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """Row of the masks for every character of all URLs, one after another."""
        # A line feed holds the place of each end of host.
        text = "".join(f".{host}\n{path}" for host, path in zip(hosts, paths))
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
        host_sizes = np.array([len(h) + 1 for h in hosts], np.int64)
        sizes = host_sizes + np.array([len(p) + 1 for p in paths], np.int64)
        points[np.cumsum(sizes) - sizes + host_sizes] = END_OF_HOST
        rows = np.searchsorted(self.alphabet, points)
        return np.where(self.alphabet[rows] == points, rows, len(self.alphabet))


def packed(bits: np.ndarray) -> np.ndarray:
    """``bits`` along the last axis as 64-bit words, the first bit lowest."""
    short = max(-bits.shape[-1] % 64, 64 - bits.shape[-1])
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, short)])
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def judged_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every page.

    Returns one row per row of ``pages``: ``page_id``, ``host`` (after the first
    ``://``, A-Z lower-cased), ``path`` (without query and fragment), ``rule``
    and ``pattern`` (the address that decided: ``rule`` if it is plain,
    ``pattern`` if it holds wildcards, else null) and ``verdict``, that of the
    deciding rule or ``default``.  Plain rules come before those with
    wildcards, then longer ones before shorter; of equally long ones, blocking
    rules win.  A null URL, or one without ``://``, has an empty host and path.
    Repeated rows stay; other columns are ignored.
    """
    rules = ranked(rules)
    automaton = pages.sparkSession.sparkContext.broadcast(Automaton(rules))

    def compute(hosts: list, paths: list) -> list[pa.Array]:
        places = automaton.value.first_fit(hosts, paths)
        return [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(places, pa.int32())]

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # What lies behind the first ://, split at the end of the host.
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, rest, 1), upper, lower).alias("host"),
        F.regexp_extract(url, rest, 2).alias("path"),
    )
    fields = [parts.schema["host"], parts.schema["path"], StructField("place", IntegerType())]
    found = map_columns(parts, ["host", "path"], fields, compute)
    table = F.broadcast(
        pages.sparkSession.createDataFrame(
            [(i, r.address if r.plain else None, None if r.plain else r.address, r.verdict) for i, r in enumerate(rules)],
            "place int, rule string, pattern string, verdict string",
        )
    )
    return found.join(table, "place", "left").select(
        "page_id", "host", "path", "rule", "pattern", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def pages_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` table in ``folder``."""
    return judged_urls(spark.read.parquet(f"{folder}/pages.parquet"), CRAWL_RULES + UNWANTED_SITES)
