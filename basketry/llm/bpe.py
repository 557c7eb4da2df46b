"""Byte-level BPE: encode texts into token ids and decode them again.

Texts are first split into pieces (contractions, words with the space before
them, numbers, symbols, white space), as the usual pattern for these
vocabularies does::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs.  Each code point gets a class, each class is a
function on the states of a small automaton, and because such functions
compose associatively the states of a whole batch come from a prefix scan over
blocks.  A piece starts where state and class say so.

Pieces are then merged pair by pair; a cache keeps the ids of known pieces.
Ids are packed as little-endian unsigned 32-bit integers, the layout of flat
token files, next to each token's byte offset in the text, so that decoding
writes every token straight to its place.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from functools import cache, lru_cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from basketry.llm.batches import map_columns

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Classes of code points, some split by what follows them: white space before
# more white space or the end (GAP), the last space (GLUE) or other white space
# (BREAK) before something else, and apostrophes that one (TAIL1) or two
# (TAIL2) letters could complete to a contraction.
LETTER, NUMBER, SYMBOL, GAP, GLUE, BREAK, TAIL1, TAIL2, RESET = range(9)
# States: nothing open, or inside a piece of that kind; AFTER_GLUE holds a
# space that the next run takes along, WANT1 and WANT2 expect letters of a
# contraction.
NONE, WORD, DIGITS, SYMBOLS, AFTER_GLUE, SPACE, WANT1, WANT2 = range(8)


def _step(state: int, kind: int) -> int:
    """The state after a code point of class ``kind``."""
    if kind == LETTER:
        return {WANT1: NONE, WANT2: WANT1}.get(state, WORD)
    if kind in (TAIL1, TAIL2):
        inside = state in (SYMBOLS, AFTER_GLUE)
        return SYMBOLS if inside else WANT1 if kind == TAIL1 else WANT2
    return {NUMBER: DIGITS, SYMBOL: SYMBOLS, GAP: SPACE, GLUE: AFTER_GLUE, BREAK: SPACE, RESET: NONE}[kind]


def _starts(state: int, kind: int) -> bool:
    """Whether a piece starts at a code point of class ``kind``."""
    going_on = {
        LETTER: (WORD, AFTER_GLUE, WANT1, WANT2),
        NUMBER: (DIGITS, AFTER_GLUE),
        SYMBOL: (SYMBOLS, AFTER_GLUE),
        TAIL1: (SYMBOLS, AFTER_GLUE),
        TAIL2: (SYMBOLS, AFTER_GLUE),
        GAP: (SPACE,),
    }
    return state not in going_on.get(kind, ())


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the transition functions: composition, application, piece starts.

    Functions 0 to 8 are those of the classes; the rest arise by composition.
    """
    functions = [tuple(_step(s, k) for s in range(8)) for k in range(9)]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    for first in functions:  # grows while it is read, until nothing new arises
        for then in functions[:9]:
            both = tuple(then[s] for s in first)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
    composed = [number[tuple(g[s] for s in f)] for f, g in product(functions, repeat=2)]
    starts = np.array([[_starts(s, k) for k in range(9)] for s in range(8)])
    return np.array(composed).reshape(len(functions), -1), np.array(functions), starts


@cache
def _classes() -> np.ndarray:
    """Class of every code point, before looking at its neighbours."""
    table = np.full(0x110000, SYMBOL, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for code in range(0x110000):
        kind = kinds.get(unicodedata.category(chr(code))[0])
        if kind is not None:
            table[code] = kind
    # White space: tab to carriage return, and the code points with the Unicode property.
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[spaces] = BREAK
    return table


def _kinds(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of every code point in context; ``ends`` are positions between texts."""
    kinds = _classes()[codes]
    kinds[ends] = RESET
    follows = np.append(kinds[1:], RESET)
    space = kinds == BREAK
    kinds[space & (codes == 0x20)] = GLUE
    kinds[space & ((follows == BREAK) | (follows == RESET))] = GAP
    quotes = np.flatnonzero(codes == ord("'"))
    ahead = np.append(codes, [0, 0])
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = TAIL1
    double = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        double |= (one == ord(a)) & (two == ord(b))
    kinds[quotes[double]] = TAIL2
    return kinds


BLOCK = 512


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` where a piece or a separator between texts starts."""
    compose, apply, starts = _automaton()
    kinds = _kinds(codes, ends)
    blocks = -(-len(kinds) // BLOCK)
    # One row per position within a block, one column per block.
    grid = np.full(blocks * BLOCK, RESET, np.uint8)
    grid[: len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T).astype(np.intp)
    total = grid[0]
    for row in grid[1:]:
        total = compose[total, row]
    # Prefix scan over the blocks: after each step a block covers twice as many.
    reach = 1
    while reach < blocks:
        total = np.concatenate([total[:reach], compose[total[:-reach], total[reach:]]])
        reach *= 2
    state = np.append(NONE, apply[total[:-1], NONE])
    opened = np.empty(grid.shape, bool)
    for i, row in enumerate(grid):
        opened[i] = starts[state, row]
        state = apply[row, state]
    return np.flatnonzero(opened.T.reshape(-1)[: len(kinds)])


class Encoder(dict):
    """Packed ids by piece, filled as pieces turn up.

    Holds at most ``limit`` pieces; later ones are merged each time they come.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 400_000):
        super().__init__()
        self.ranks, self.limit = ranks, limit

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.ranks.get(raw)
        ids = [whole] if whole is not None else [self.ranks[p] for p in self._merged(raw)]
        packed = np.array(ids, "<u4").tobytes()
        if len(self) < self.limit:
            self[piece] = packed
        return packed

    def _merged(self, raw: bytes) -> list[bytes]:
        """Merge the adjacent pair of lowest rank, the first among equals, until none has a rank."""
        if len(raw) > 100:
            return self._merged_long(raw)
        parts = [raw[i : i + 1] for i in range(len(raw))]
        rank = self.ranks.get
        ranks = [rank(a + b, 1 << 40) for a, b in pairwise(parts)]
        while ranks and (least := min(ranks)) < 1 << 40:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], 1 << 40)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], 1 << 40)
        return parts

    def _merged_long(self, raw: bytes) -> list[bytes]:
        """The same merges with a heap, for pieces of any length."""
        parts: list[bytes | None] = [raw[i : i + 1] for i in range(len(raw))]
        after, before = list(range(1, len(raw) + 1)), list(range(-1, len(raw) - 1))
        heap = [(self.ranks[raw[i : i + 2]], i, 2) for i in range(len(raw) - 1) if raw[i : i + 2] in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            # Skip pairs of which a side has been merged since.
            if parts[i] is None or j == len(raw) or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i] += parts[j]
            parts[j] = None
            after[i] = after[j]
            if after[i] < len(raw):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(raw):
                    pair = parts[a] + parts[after[a]]
                    if pair in self.ranks:
                        heapq.heappush(heap, (self.ranks[pair], a, len(pair)))
        return [p for p in parts if p is not None]


def encode_texts(texts: list, encoder: Encoder) -> list[bytes]:
    """Packed token ids of each text; null counts as empty."""
    joined = "\0".join([*(t or "" for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ends = np.cumsum(np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))) - 1
    starts = piece_starts(codes, ends)
    pieces = np.searchsorted(starts, ends).tolist()
    at = starts.tolist()
    out, first = [], 0
    for end in pieces:
        out.append(b"".join([encoder[joined[i:j]] for i, j in pairwise(at[first : end + 1])]))
        first = end + 1
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens, one per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def ranks_path(folder: str | None = None) -> str:
    """Path of the default ranks in ``folder``, else in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> Encoder:
    """One encoder per worker process and vocabulary, so that its cache outlives a task."""
    return Encoder(shared.value)


class Vocabulary:
    """Bytes of all tokens in one array, to decode by copying slices."""

    def __init__(self, ranks: dict[bytes, int]):
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def offsets(self, ids: bytes) -> bytes:
        """Byte offset of every token in the text, packed like the ids."""
        lengths = self.lengths[np.frombuffer(ids, "<u4")]
        return (np.cumsum(lengths) - lengths).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """Bytes of the text with these tokens at these offsets."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        shift = self.starts[tokens] - np.frombuffer(offsets, "<u4")
        source = np.repeat(shift, lengths)
        source += np.arange(len(source))
        return self.bytes[source].tobytes()


@lru_cache(maxsize=1)
def _vocabulary(shared: Broadcast) -> Vocabulary:
    return Vocabulary(shared.value)


class Tokenizer:
    """Encodes and decodes DataFrame columns with one vocabulary.

    The ranks are read where the session runs and broadcast: a vocabulary file
    has a fixed size, and executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.shared = spark.sparkContext.broadcast(read_ranks(path))

    def encode(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace ``text_col`` by ``n_tokens``, ``token_ids`` and ``token_offsets``.

        A null or empty text has no tokens and empty binaries.  Whole texts
        are encoded; strings of special tokens are ordinary text.
        """
        shared = self.shared

        def compute(texts: list) -> list[pa.Array]:
            ids = encode_texts(texts, _encoder(shared))
            offsets = map(_vocabulary(shared).offsets, ids)
            return [
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array(list(offsets), pa.binary()),
            ]

        fields = [
            StructField("n_tokens", LongType()),
            StructField("token_ids", BinaryType()),
            StructField("token_offsets", BinaryType()),
        ]
        return map_columns(df, [text_col], fields, compute)

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace ``token_ids`` and ``token_offsets`` by ``decoded``, the bytes of the text.

        Rows without ids (null) decode to no bytes.
        """
        shared = self.shared

        def compute(ids: list, offsets: list) -> list[pa.Array]:
            decode = _vocabulary(shared).decode
            return [pa.array([decode(i or b"", o or b"") for i, o in zip(ids, offsets)], pa.binary())]

        return map_columns(df, ["token_ids", "token_offsets"], [StructField("decoded", BinaryType())], compute)


def tokenized(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and the digest of the decoded ids for every row of ``docs``."""
    tokenizer = Tokenizer(docs.sparkSession, ranks_file)
    encoded = tokenizer.encode(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    return tokenizer.decode(encoded.withColumn("ids", F.col("token_ids"))).select(
        "doc_id", "n_tokens", F.col("ids").alias("token_ids"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_digests(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return digests of both.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the packed ids) and ``decoded_sha256`` (of the decoded bytes).  Null and
    empty texts have no tokens.  Repeated rows stay apart, other columns are
    ignored, an empty table gives no rows.
    """
    tokenizer = Tokenizer(docs.sparkSession, ranks_file)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    encoded = tokenizer.encode(rows).withColumn("ids_sha256", F.sha2("token_ids", 256))
    return tokenizer.decode(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def documents_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ``documents`` table in ``folder``."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks_path())
