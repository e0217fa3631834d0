"""Runs of words that repeat with a period, found on a grammar of the texts.

The word ids of a block of texts are compressed by Re-Pair: the most frequent pairs
of neighbours become new symbols, round after round. What is left of each text is
joined pairwise, so every text ends as one symbol. A run lies inside some symbol and
crosses the boundary of its two parts, so it is enough to search at the boundaries,
once for each symbol however often it occurs. What is found is carried over to all
places that the symbol derives, and intervals that a neighbouring word extends give
way to the longer ones that a larger symbol has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run has at least this many words, and at least this many periods.
SHORTEST, PERIODS = 24, 3
#: Words whose texts share a grammar; a longer text has one of its own. Bounds a worker's memory.
BLOCK_WORDS = 1 << 19
#: Periods tried at a time.
TRIED = 1 << 21
#: Re-Pair ends when a round replaces less than one in so many symbols; joining does the rest.
FEWEST_REPLACED = 64
#: Words next to a boundary that must recur before a period is measured there. The longer side of a run of the
#: least length has at least 12 words and one and a half periods, so this many are left after one period.
CONTEXT = 4
RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")


@dataclass
class Places:
    """Where symbols stand: parallel arrays of the symbol, and the word at which it starts, its second part starts, and it ends."""

    symbol: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def frequent_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of neighbours are to be replaced, and the kind of each, numbered from 0.

    ``joined`` tells which neighbours belong to one text. Pairs that occur twice or more
    are replaced, the more frequent before those they overlap.
    """
    keys = np.where(joined, symbols[:-1] << 32 | symbols[1:], -1)
    kinds, kind, times = np.unique(keys, return_inverse=True, return_counts=True)
    mixed = np.arange(len(kinds)) * 0x9E3779B1 & 0xFFFFFFFF  # of equally frequent pairs one has to go first
    weight = np.where((times > 1) & (kinds >= 0), times << 32 | mixed, 0)[kind]
    before = np.append(0, weight[:-1])
    at = np.arange(len(weight))
    first = np.maximum.accumulate(np.where(weight != before, at, 0))  # of a row of equal pairs, as in "a a a a"
    chosen = (weight > 0) & ((at - first) % 2 == 0) & (before[first] < weight) & (np.append(weight[1:], 0) <= weight)
    chosen = np.flatnonzero(chosen)
    used = np.zeros(len(kinds), dtype=np.int64)
    used[kind[chosen]] = 1
    return chosen, (np.cumsum(used) - 1)[kind[chosen]]


def derivation(words: np.ndarray, bounds: np.ndarray) -> Places:
    """All places of symbols of ``SHORTEST`` or more words in a grammar of the texts; text k is ``words[bounds[k]:bounds[k + 1]]``."""
    symbols, start = words.astype(np.int64), np.arange(len(words))
    end, text = start + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    fresh, found, pairing = int(words.max(initial=0)) + 1, [], True
    while len(symbols) > 1 and (joined := text[1:] == text[:-1]).any():
        if pairing:
            at, kind = frequent_pairs(symbols, joined)
            pairing = len(at) * FEWEST_REPLACED >= len(symbols)
        if not pairing:
            place = np.arange(len(symbols)) - np.searchsorted(text, text)
            at = np.flatnonzero(joined & (place[:-1] % 2 == 0))
            kind = np.arange(len(at))
        new = kind + fresh
        fresh += int(kind.max()) + 1
        long = end[at + 1] - start[at] >= SHORTEST
        found.append((new[long], start[at][long], start[at + 1][long], end[at + 1][long]))
        symbols[at], end[at] = new, end[at + 1]
        left = np.ones(len(symbols), dtype=np.bool_)
        left[at + 1] = False
        symbols, start, end, text = symbols[left], start[left], end[left], text[left]
    parts = zip(*found, strict=True) if found else [[np.empty(0, np.int64)]] * 4
    return Places(*(np.concatenate(part) for part in parts))


class Recurrence:
    """How far words go on alike at two places, by sums of hashes that fit any length."""

    def __init__(self, words: np.ndarray) -> None:
        base = np.uint64(0xD6E8FEB86659FD93)
        value = words.astype(np.uint64) + np.uint64(1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            value = (value ^ value >> np.uint64(shift)) * np.uint64(factor)
        self.power = np.cumprod(np.append(np.uint64(1), np.full(len(words), base)))
        self.sums = np.append(np.uint64(0), np.cumsum(value * self.power[:-1]))
        near = value[CONTEXT - 1 :].copy()
        for k in range(1, CONTEXT):
            near = near * base + value[CONTEXT - 1 - k : len(value) - k]
        self.near = near

    def same_context(self, a: np.ndarray, b: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Where ``inside`` holds and the next words at ``a`` and ``b`` are alike."""
        last = len(self.near) - 1
        return inside & (self.near[np.clip(a, 0, last)] == self.near[np.clip(b, 0, last)])

    def common(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on, or before it, recur ``period`` words later; ``most`` at most."""
        length = np.zeros(len(at), dtype=np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            more = np.minimum(length + (1 << bit), most)
            low, high = (at - more, at) if back else (at, at + more)
            alike = (self.sums[high] - self.sums[low]) * self.power[period] == self.sums[high + period] - self.sums[low + period]
            length = np.where(alike & (length + (1 << bit) <= most), more, length)
        return length


def boundary_runs(words: np.ndarray, symbols: Places) -> np.ndarray:
    """Rows (symbol's index, start, end, period) of the runs inside each symbol that cross its boundary.

    Of the periods that an interval has only the smallest is given.
    """
    recurrence = Recurrence(words)
    most = (symbols.end - symbols.start) // PERIODS
    total, found, first = np.cumsum(most), [np.empty((0, 4), np.int64)], 0
    while first < len(most):
        last = max(first + 1, int(np.searchsorted(total, total[first] - most[first] + TRIED, "right")))
        count = most[first:last]
        of = np.repeat(np.arange(first, last), count)
        period = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + 1
        start, middle, end = symbols.start[of], symbols.middle[of], symbols.end[of]
        after = recurrence.same_context(middle, middle + period, middle + period + CONTEXT <= end)
        ahead = middle - period
        before = recurrence.same_context(middle - CONTEXT, ahead - CONTEXT, ahead - CONTEXT >= start)
        hit = np.concatenate([np.flatnonzero(after), np.flatnonzero(before)])
        at = np.concatenate([middle[after], ahead[before]])
        of, period, start, end = of[hit], period[hit], start[hit], end[hit]
        low = at - recurrence.common(at, period, at - start, back=True)
        high = at + period + recurrence.common(at, period, end - at - period, back=False)
        long = high - low >= np.maximum(SHORTEST, PERIODS * period)
        found.append(np.stack([of, low, high, period], axis=1)[long])
        first = last
    return smallest_periods(np.concatenate(found))


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each of the intervals, in order; the last column is the period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.append(True, (runs[1:, :-1] != runs[:-1, :-1]).any(axis=1))[: len(runs)]]


def checked(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """``runs`` (start, end, period) compared word by word, and cut where hashes were alike but words were not."""
    exact = [np.empty((0, 3), np.int64)]
    for start, end, period in runs.tolist():
        other = np.flatnonzero(words[start : end - period] != words[start + period : end])
        low, high = np.append(start, other + start + 1), np.append(other + start, end - period) + period
        exact.append(np.stack([low, high, np.full(len(low), period)], axis=1))
    exact = np.concatenate(exact)
    return exact[exact[:, 1] - exact[:, 0] >= np.maximum(SHORTEST, PERIODS * exact[:, 2])]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs of the texts ``words[bounds[k]:bounds[k + 1]]``, by start and then end."""
    places = derivation(words, bounds)
    if not len(places.symbol):
        return np.empty((0, 3), np.int64)
    order = np.argsort(places.symbol, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(places.symbol[order]) > 0))
    times = np.diff(np.append(first, len(order)))
    once = order[first]  # one place of each symbol
    runs = boundary_runs(words, Places(*(part[once] for part in vars(places).values())))
    # to all places of the symbol
    of, again = runs[:, 0], times[runs[:, 0]]
    nth = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
    moved = places.start[order[np.repeat(first[of], again) + nth]] - np.repeat(places.start[once[of]], again)
    runs = np.repeat(runs[:, 1:], again, axis=0)
    runs[:, :2] += moved[:, None]
    runs = checked(words, smallest_periods(runs))
    start, end, period = runs.T
    text = np.searchsorted(bounds, start, "right") - 1
    earlier, later = np.maximum(start - 1, 0), np.minimum(end, len(words) - 1)
    longer = (start > bounds[text]) & (words[earlier] == words[earlier + period])
    longer |= (end < bounds[text + 1]) & (words[later] == words[later - period])
    return smallest_periods(runs[~longer])


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in blocks of about ``BLOCK_WORDS``."""
    block, size = [], 0
    for text in texts:
        block.append((text.as_py() or "").encode().split())  # bytes are cut at ASCII white space only
        size += len(block[-1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def runs_of_block(block: list[list[bytes]]) -> pa.StructArray:
    """The runs of each text and the text without repeats."""
    ends = np.cumsum([0, *map(len, block)])
    ids = pa.array([word for text in block for word in text], pa.binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(ids, ends)
    start, end, period = runs.T
    text = np.searchsorted(ends, start, "right") - 1
    runs, text = runs[order := np.lexsort((period, start, text))], text[order]
    start, end, period = runs.T
    covered = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, end, -1)
    kept, repeats = np.cumsum(covered) == 0, set(text.tolist())
    collapsed = [
        b" ".join([word for word, keep in zip(words, kept[ends[k] :], strict=False) if keep] if k in repeats else words)
        for k, words in enumerate(block)
    ]
    rows = pa.StructArray.from_arrays([pa.array(part) for part in (start - ends[text], end - start, period)], ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, rows), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"]
    )


@F.arrow_udf(T.StructType().add("runs", T.ArrayType(RUN)).add("collapsed", "string"))
def periodic_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The runs of a text, and the text with each run cut to its first period.

    A run is a stretch of consecutive words with smallest period q (words q apart are
    identical), at least 24 words and 3 periods long, that no neighbouring word extends.
    Words are what stands between ASCII white space; ``start`` counts them from 0. Runs
    come by start, then period. The words left are joined by single spaces. A null text
    counts as empty: no runs, and an empty text.
    """
    for texts in batches:
        yield pa.concat_arrays([runs_of_block(block) for block in _blocks(texts)])
