"""Periodic runs of words, such as a menu or a sentence that a page repeats over and over.

A run of period q matches itself q words further on. For each period, the places
3q words apart are compared with those q words on: a run of four periods can't
lie between them. How far two places agree is told without reading the words:
only the suffixes at places sampled by a difference cover are sorted, any two
places reach sampled ones after the same few words, and from there on the least
common prefix between neighbours in the sorted order answers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chataudit.llm.text import join_words, ranges, span_hashes, utf8, with_text_columns, words

#: A run has at least this many words and periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: A difference cover: each number below CYCLE is a difference of two of these, modulo CYCLE.
COVER, CYCLE = np.array([0, 1, 3, 9]), 13

#: For two places modulo CYCLE, how many words on both are sampled.
SHIFT = np.array([[next(s for s in range(CYCLE) if (a + s) % CYCLE in COVER and (b + s) % CYCLE in COVER)
                   for b in range(CYCLE)] for a in range(CYCLE)])

#: Places compared at a time.
BLOCK = 1 << 20


class Extensions:
    """How many symbols agree from two places on. The last symbol must occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.places = np.flatnonzero(np.isin(np.arange(len(symbols)) % CYCLE, COVER))
        m = len(self.places)
        self.number = np.full(len(symbols) + 1, m)
        self.number[self.places] = np.arange(m)
        self.far = np.append(self.places, len(symbols))
        rank, span, levels = self._first_words(), CYCLE, []
        while True:
            levels.append((span, np.append(rank, -1)))
            if rank.max() + 1 == m:
                break
            rank = np.unique(rank * (m + 1) + levels[-1][1][self._onward(np.arange(m), span)] + 1, return_inverse=True)[1]
            span *= 2
        self.rank = rank
        self.least = [self._common_prefixes(np.argsort(rank), levels)]
        while 2 << len(self.least) - 1 <= len(self.least[0]):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _onward(self, sampled: np.ndarray, span: int) -> np.ndarray:
        """The sampled places ``span`` symbols further on; beyond the end, their number."""
        return self.number[np.minimum(self.far[sampled] + span, len(self.symbols))]

    def _first_words(self) -> np.ndarray:
        """The order of the sampled places by their first CYCLE symbols, several packed into each key."""
        bits = max(1, int(self.symbols.max()).bit_length())
        width = min(63 // bits, CYCLE)
        n = len(self.symbols) + CYCLE
        padded = np.append(self.symbols, np.zeros(CYCLE + width, np.int64))
        packed = padded[:n].copy()
        for k in range(1, width):
            packed = packed << bits | padded[k:n + k]
        # The last key may overlap the one before.
        keys = [packed[self.places + min(k, CYCLE - width)] for k in range(0, CYCLE, width)]
        order = np.lexsort(keys[::-1])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.append(0, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)))
        return rank

    def _common_prefixes(self, order: np.ndarray, levels: list) -> np.ndarray:
        """How many symbols each sampled suffix shares with the next one in the order."""
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int64)
        for span, rank in reversed(levels):
            same = rank[a] == rank[b]
            common += span * same
            a, b = np.where(same, self._onward(a, span), a), np.where(same, self._onward(b, span), b)
        return common + self._compare(self.places[a], self.places[b], np.full(len(a), CYCLE))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many symbols agree, up to ``most``, by reading them."""
        common = np.zeros(len(a), np.int64)
        alive = np.arange(len(a))
        for k in range(CYCLE):
            alive = alive[most[alive] > k]
            alive = alive[self.symbols[a[alive] + k] == self.symbols[b[alive] + k]]
            common[alive] += 1
        return common

    def at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from each place in ``a`` and the other one in ``b`` on."""
        shift = SHIFT[a % CYCLE, b % CYCLE]
        common = self._compare(a, b, shift)
        on = np.flatnonzero(common == shift)
        x, y = (self.rank[self.number[p[on] + shift[on]]] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            common[on[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return common


def find_runs(symbols: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The start, end and least period of each run, in the order of these.

    ``symbols`` has one text after the other, each between symbols that occur
    once; ``begin`` and ``size`` tell where the texts are.
    """
    onward, back = Extensions(symbols), Extensions(symbols[::-1].copy())
    most = size // LEAST_PERIODS
    text, period = np.repeat(np.arange(len(size)), most), ranges(np.ones(len(size), np.int64), most)
    step = (LEAST_PERIODS - 1) * period
    count = -(-(size[text] - period) // step)
    total = np.append(0, np.cumsum(count))
    found, k = [np.zeros((0, 3), np.int64)], 0
    while k < len(count):
        stop = max(k + 1, int(np.searchsorted(total, total[k] + BLOCK, "right")) - 1)
        pair = np.repeat(np.arange(k, stop), count[k:stop])
        place = begin[text[pair]] + ranges(np.zeros(stop - k, np.int64), count[k:stop]) * step[pair]
        q = period[pair]
        same = symbols[place] == symbols[place + q]
        place, q = place[same], q[same]
        start = place - back.at(len(symbols) - place - q, len(symbols) - place)
        end = place + q + onward.at(place, place + q)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.unique(np.column_stack([start, end, q])[long], axis=0))
        k = stop
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also matches itself at multiples of its period.
    return runs[np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[:len(runs)]]


def collapse_runs(df: DataFrame, text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """``df`` with ``runs`` and ``collapsed``.

    ``runs`` lists the start (a word's number from 0), length and least period, in
    words, of each stretch that repeats itself at least LEAST_PERIODS times and
    can't be extended, ordered by start and period. ``collapsed`` has the text's
    words, joined by one blank, without those that any run holds after its first
    period. Null, empty and short texts have no runs; a null text gives an empty
    one. Repeated rows give equal results, and columns named like the added ones
    are replaced.
    """
    def start():
        def make(column: pa.Array) -> list[pa.Array]:
            data, offsets = utf8(column)
            starts, ends, before = words(data, offsets)
            size = np.diff(before)
            # Each text lies between symbols of its own.
            begin = before[:-1] + np.arange(len(size)) + 1
            known, number = np.unique(span_hashes(data, starts, ends), return_inverse=True)
            symbols = np.empty(len(starts) + len(size) + 1, np.int64)
            symbols[np.append(0, begin + size)] = len(known) + np.arange(len(size) + 1)
            symbols[ranges(begin, size)] = number
            runs = find_runs(symbols, begin, size)
            text_of = np.searchsorted(begin, runs[:, 0], "right") - 1
            # +1 where a run's repetitions begin and -1 where they end.
            depth = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(symbols) + 1) \
                - np.bincount(runs[:, 1], minlength=len(symbols) + 1)
            kept = np.cumsum(depth)[ranges(begin, size)] == 0
            first = runs[:, 0] - begin[text_of]
            order = np.lexsort([runs[:, 2], first, text_of])
            items = pa.StructArray.from_arrays(
                [pa.array(x[order]) for x in (first, runs[:, 1] - runs[:, 0], runs[:, 2])], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(size) + 1)), pa.int32()), items)
            return [lists, join_words(data, starts[kept], ends[kept], np.append(0, np.cumsum(kept))[before])]
        return make

    return with_text_columns(df, text, "runs array<struct<start: long, length: long, period: long>>, collapsed string", start, keep)
