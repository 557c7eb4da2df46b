"""Vectorised 64-bit hashes of the words of a text.

A word's hash is a polynomial of its bytes modulo 2**64.  The hashes of all
words of a text come from one running sum over its bytes, without a Python
step per word.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64, at least ``count`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = 1 << max(12, (count - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Value of each byte in a word: 0 for separators; with ``fold_case`` A-Z count as a-z."""
    every = bytes(range(256))
    table = np.frombuffer(every.lower() if fold_case else every, np.uint8).astype(np.uint16) + 1
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


# All ASCII but digits and letters; bytes of other characters belong to words.
PLAIN_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def word_hashes(text: str | None, table: np.ndarray = PLAIN_WORDS) -> np.ndarray:
    """Hash of every word of ``text``, in order; none for a null or empty text."""
    values = table[np.frombuffer((text or "").encode(), np.uint8)]
    inside = np.zeros(len(values) + 2, bool)
    inside[1:-1] = values != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values) + 1)[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Running hash of every ``size`` consecutive words, one sum over all words."""
    if len(words) < size:
        return words[:0]
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words) + 1)[: len(words)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * powers(INVERSE, len(words) + 1)[: len(words) - size + 1])
