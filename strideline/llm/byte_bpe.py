"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern, and each piece is merged on its own. The pairs
waiting to merge sit in buckets by merge rank; a two-level bitmap over the ranks
finds the lowest bucket that holds any. A piece of n bytes so takes about n log n
steps, however long it is, where a scan for the best pair would take n squared.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_PIECES = 1_200_000
#: Longer pieces are rarely met twice, so they are not remembered.
REMEMBERED_CHARS = 64
#: Python keeps one copy of each number up to this, so that a list of them is fast and small.
SHORT_BYTES = 256
#: The pieces of a longer text are taken one by one instead of all at once.
LONG_CHARS = 1 << 18
#: Texts whose ids a worker returns at a time.
SLICE_ROWS = 500

BITS = [1 << bit for bit in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks by token bytes, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe(dict):
    """Encoder for one table of merge ranks; as a dict, the ids (packed as int32) of the pieces met so far."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = REMEMBERED_PIECES) -> None:
        super().__init__()
        self.remembered = remembered
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        last = max(ranks.values())
        self.bits = {token: last - rank for token, rank in ranks.items()}  # the lowest rank has the highest bit
        self.words = [0] * ((last >> 8) + 1)  # of the bitmap; all 0 between pieces
        self.split = regex.compile(SPLIT_PATTERN)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece.

        ``buckets`` has the positions waiting to merge by the bit of their rank, ``words`` a
        bit for each bucket, and ``top`` a bit for each word that isn't 0. The highest bit
        is next, and of a bucket the leftmost position.
        """
        if (rank := self.ranks.get(piece)) is not None:
            return [rank]
        bit_of = self.bits.get
        n = len(piece)
        numbers = list if n < SHORT_BYTES else partial(array, "q")
        after = numbers(range(1, n + 2))  # where the next part starts
        before = numbers(range(-1, n))
        waiting = numbers((-1,)) * (n + 1)  # bit of the part that starts here with the next one
        buckets, words, top = {}, self.words, 0
        changed = range(n - 1)
        while True:
            for i in changed:
                bit = waiting[i] = bit_of(piece[i : after[after[i]]], -1)
                if bit in buckets:
                    heappush(buckets[bit], i)
                elif bit >= 0:
                    buckets[bit] = [i]
                    words[bit >> 8] |= BITS[bit & 255]
                    top |= 1 << (bit >> 8)
            while top:
                word = top.bit_length() - 1
                low = words[word].bit_length() - 1
                bit = word << 8 | low
                i = heappop(buckets[bit])
                if not buckets[bit]:
                    del buckets[bit]
                    words[word] ^= BITS[low]
                    if not words[word]:
                        top ^= 1 << word
                if waiting[i] == bit:  # else one of the two parts has merged otherwise since
                    break
            else:
                break
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            waiting[gone] = waiting[i] = -1
            if end < n:
                changed = (before[i], i) if i else (i,)
            else:
                changed = (before[i],) if i else ()
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= self.remembered:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        pieces = self.split.findall(text) if len(text) < LONG_CHARS else (found[0] for found in self.split.finditer(text))
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _worker_bpe(ranks: Broadcast, remembered: int = REMEMBERED_PIECES) -> ByteBpe:
    """One encoder for all tasks of a worker, so that a later task still knows the pieces of earlier ones."""
    return ByteBpe(ranks.value, remembered)


def _slices(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of all batches, ``SLICE_ROWS`` at a time; bounds what a worker holds besides its input."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS).to_pylist()


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(ids))


def encoder(spark: SparkSession, ranks_path: str, remembered: int = REMEMBERED_PIECES):
    """A function from a text column to its token ids (``array<int>``).

    A null text has no ids, as an empty one. The driver reads the rank file, whose
    size is fixed, and sends it to the executors. Their workers outlive the job and keep
    the ids of ``remembered`` pieces, about 150 bytes each; fewer leave other jobs more room.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _worker_bpe(ranks, remembered)
        for texts in _slices(batches):
            yield _id_lists([bpe.encode(text or "") for text in texts])

    return encode


def decoder(spark: SparkSession, ranks_path: str):
    """A function from a column of token ids to the bytes they stand for; null stays null."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _worker_bpe(ranks)
        for lists in _slices(batches):
            yield pa.array([None if ids is None else bpe.decode(ids) for ids in lists], pa.binary())

    return decode


def round_trip(spark: SparkSession, ranks_path: str):
    """A function from a text column to ``struct<ids array<int>, decoded binary>``, to check an encoding.

    Both steps share a worker, which halves the memory that an executor needs for them.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("ids array<int>, decoded binary")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _worker_bpe(ranks)
        for texts in _slices(batches):
            ids = [bpe.encode(text or "") for text in texts]
            decoded = pa.array([bpe.decode(of_text.tolist()) for of_text in ids], pa.binary())
            yield pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "decoded"])

    return there_and_back


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
