"""Byte-level byte-pair encoding with a given vocabulary, and its decoding.

Pieces of text are encoded together: padded to the width of their length
bucket, they form numpy matrices in which every row merges one pair a round.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# How text is split into pieces before encoding; merges never cross a split.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space before anything but white space always begins a piece, so text can be
# cut there first and each cut-out word be split only once.
WORD_START = re.compile(r" (?=\S)")
WIDTHS = (4, 8, 16, 32, 64, 128, 256, 512)  # longer pieces are merged one by one
CELLS = 1 << 17  # of one matrix
KNOWN_WORDS = 60_000  # encoded words a worker remembers
KNOWN_LENGTH = 40  # characters of the longest of them
GROUP = 1 << 18  # characters of the texts encoded together, unless one text is longer
NO_PAIR = np.iinfo(np.int32).max


class PairTable:
    """Open-addressing hash table from two adjacent token ids to the id they merge into."""

    SHIFT, MIX = 17, np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pairs: np.ndarray):
        """From rows of left id, right id and merged id."""
        bits = max(4, (2 * len(pairs)).bit_length())
        self.down = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NO_PAIR, np.int32)
        left, right, values = pairs.reshape(-1, 3).T
        keys = (left.astype(np.int64) << self.SHIFT) | right
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of keys that want one slot, the last gets it
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * self.MIX) >> self.down).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, NO_PAIR where two tokens do not merge; -1 stands for padding."""
        keys = (left.astype(np.int64) << self.SHIFT) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = self.values[slots]
        open_ = np.flatnonzero((self.keys[slots] != keys))
        while len(open_):
            found[open_] = NO_PAIR
            open_ = open_[self.keys[slots[open_]] != -1]
            slots[open_] = (slots[open_] + 1) & self.mask
            hit = self.keys[slots[open_]] == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit]
        return found


class Vocabulary:
    """Tokens and their ranks; a rank is also the token's id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        pairs = (
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.table = PairTable(np.fromiter(pairs, np.dtype((np.int32, 3))))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Any number of texts encoded, a GROUP at a time."""
        packed: list[bytes] = []
        group: list[str | None] = []
        size = 0
        for text in texts:
            if group and size + len(text or "") > GROUP:
                packed += self.encode(group)
                group, size = [], 0
            group.append(text)
            size += len(text or "")
        return packed + self.encode(group)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        cut = [WORD_START.split(text) if text else [""] for text in texts]
        known = self.known
        firsts = [words[0] for words in cut]
        new = list({word for words in cut for word in words[1:] if word not in known})
        encoded = self.encode_words(firsts + [" " + word for word in new])
        known.update(zip(new, encoded[len(firsts) :]))
        packed = [first + b"".join([known[word] for word in words[1:]]) for first, words in zip(encoded, cut)]
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in new:
            if len(word) > KNOWN_LENGTH:
                known.pop(word, None)
        return packed

    def encode_words(self, words: list[str]) -> list[bytes]:
        split = [SPLIT.findall(word) for word in words]
        pieces = list({piece for pieces in split for piece in pieces})
        ids = dict(zip(pieces, self.encode_pieces([piece.encode("utf-8") for piece in pieces])))
        return [b"".join([ids[piece] for piece in pieces]) for pieces in split]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {width: [] for width in WIDTHS}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > WIDTHS[-1]:
                out[i] = self._merge_long(piece)
            else:
                buckets[next(width for width in WIDTHS if len(piece) <= width)].append(i)
        for width, members in buckets.items():
            for start in range(0, len(members), CELLS // width):
                self._merge_rows(pieces, members[start : start + CELLS // width], width, out)
        return out

    def _merge_rows(self, pieces: list[bytes], members: list[int], width: int, out: list[bytes]) -> None:
        """Merge each row's leftmost pair of lowest rank, round by round.

        A merge shortens its row by one token, so after each round the matrix
        is compacted to one column less, and rows without a pair leave it.
        ``merged`` holds at each place what it and the next one merge into.
        """
        rows = np.array(members)
        lengths = np.array([len(pieces[i]) for i in members])
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((len(rows), width), -1, np.int32)
        ids[filled] = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in members]), np.uint8)]
        merged = np.full_like(ids, NO_PAIR)
        merged[:, :-1] = self.table.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), -1)
        while len(rows):
            at = merged.argmin(axis=1)
            lowest = merged[np.arange(len(rows)), at]
            done = lowest == NO_PAIR
            if done.any():
                ended = ids[done]
                packed, ends = ended[ended >= 0].astype("<u4").tobytes(), np.cumsum((ended >= 0).sum(axis=1)) * 4
                start = 0
                for i, end in zip(rows[done].tolist(), ends.tolist()):
                    out[i], start = packed[start:end], end
                rows, ids, merged, at, lowest = (x[~done] for x in (rows, ids, merged, at, lowest))
                if not len(rows):
                    return
            each = np.arange(len(rows))
            ids[each, at] = lowest
            stays = np.ones(ids.shape, bool)
            stays[each, at + 1] = False
            ids, merged = (x[stays].reshape(len(rows), -1) for x in (ids, merged))
            last = ids.shape[1] - 1
            after = np.where(at < last, ids[each, np.minimum(at + 1, last)], -1)
            merged[each, at] = self.table.find(ids[each, at], after)
            inner = np.flatnonzero(at > 0)
            merged[inner, at[inner] - 1] = self.table.find(ids[inner, at[inner] - 1], ids[inner, at[inner]])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, with its pairs in a heap by rank and place."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def merges_into(left: int, right: int) -> int | None:
            return self.ranks.get(self.tokens[left] + self.tokens[right])

        pairs = enumerate(zip(ids, ids[1:]))
        heap = [(merged, i, *pair) for i, pair in pairs if (merged := merges_into(*pair)) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j == len(ids) or ids[j] != right:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (merged := merges_into(ids[a], ids[b])) is not None:
                    heapq.heappush(heap, (merged, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """From the content of a rank file: lines of a token in base64 and its rank."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def _rank_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """The rank file's content; only the driver reads the file."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def codec(spark: SparkSession, path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Functions of a column that encode texts and decode ids with the rank file at ``path``.

    ``encode`` gives a text's ids as one binary value of little-endian unsigned
    32-bit integers, empty for a NULL or empty text; ``decode`` gives the bytes
    of such a value, empty for NULL.
    """
    ranks = _rank_file(spark, path)

    @F.pandas_udf(BinaryType())
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(vocabulary(ranks.value).encode_all(texts), dtype=object)

    @F.pandas_udf(BinaryType())
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series([vocabulary(ranks.value).decode(ids or b"") for ids in packed], dtype=object)

    return encode, decode


def round_trip(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function that gives a text's ``ids`` and what they are ``decoded`` to, encoding it once (see ``codec``)."""
    ranks = _rank_file(spark, path)

    @F.pandas_udf("ids binary, decoded binary")
    def trip(texts: pd.Series) -> pd.DataFrame:
        known = vocabulary(ranks.value)
        ids = known.encode_all(texts)
        return pd.DataFrame({"ids": ids, "decoded": [known.decode(packed) for packed in ids]}, dtype=object)

    return trip
