"""Repeated word windows, found by backward search in compressed full-text indexes.

Each shard of passages is indexed once: the words that precede the sorted
suffixes (the Burrows-Wheeler transform) lie in a wavelet tree of packed bits.
The passages are then streamed against the index. Each backward step extends the
matches of all windows by one word; a window that reaches WIDTH words has its
interval of suffixes, and the smallest key there says which text had it first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chataudit.llm.passages import Units, covered, without_repeats
from chataudit.llm.text import ranges, run_hashes, span_hashes, utf8, words

WIDTH = 13

#: Bytes of passages that a task indexes.
SHARD_BYTES = 4_000_000

#: Words that choose a window's anchor.
ANCHOR = 4


class WaveletTree:
    """How often a symbol occurs before a place: one row of packed bits for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.words, self.before, self.zeros = [], [], []
        for b in reversed(range(self.bits)):
            ones = (symbols >> b & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            self.words.append(packed)
            self.before.append(np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))[:-1])
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The occurrences of each symbol before each place, plus a number that depends on the symbol only."""
        for level, b in enumerate(reversed(range(self.bits))):
            at = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.before[level][at] + np.bitwise_count(self.words[level][at] & below)
            place = np.where(symbol >> b & 1, self.zeros[level] + ones, place - ones)
        return place


class FmIndex:
    """Full-text index of a row of symbols for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        rank, span = symbols.astype(np.int64), 1
        while True:
            self.suffixes = np.argsort(rank, kind="stable")
            if span >= depth:
                break
            ordered = rank[self.suffixes]
            dense = np.empty(n, np.int64)
            dense[self.suffixes] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
            rank = dense * (n + 1)
            rank[:-span] += dense[span:] + 1
            span *= 2
        self.tree = WaveletTree(symbols[self.suffixes - 1])
        self.begin = np.searchsorted(np.sort(symbols), np.arange(int(symbols.max(initial=0)) + 2))
        self.origin = self.tree.rank(np.arange(len(self.begin) - 1), np.zeros(len(self.begin) - 1, np.int64))

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """One bound of the interval of suffixes that start with a symbol and then with what ``place`` bounds."""
        return self.begin[symbol] + self.tree.rank(symbol, place) - self.origin[symbol]


def first_keys(symbols: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each window of WIDTH symbols, the smallest of ``keys`` where its symbols occur."""
    index = FmIndex(symbols, WIDTH)
    key = keys[index.suffixes]
    result = keys[starts].copy()
    last = symbols[starts + WIDTH - 1]
    low, high, window = index.begin[last], index.begin[last + 1], np.arange(len(starts))
    for step in range(WIDTH - 2, -1, -1):
        # A window that nothing else matches any more keeps its own key.
        alive = high - low > 1
        low, high, window = low[alive], high[alive], window[alive]
        symbol = symbols[starts[window] + step]
        low, high = index.extend(symbol, low), index.extend(symbol, high)
    if len(window):
        result[window] = np.minimum.reduceat(np.append(key, key[-1:]), np.column_stack([low, high]).ravel())[::2]
    return result


def index(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The runs of windows in a shard's passages, with the smallest key of a text that has them."""
    data, offsets = utf8(table["body"].cast(pa.string()))
    starts, ends, before = words(data, offsets)
    size = np.diff(before)
    # Symbol 0 ends each passage, so that no match crosses over.
    symbols = np.zeros(len(starts) + len(size), np.int64)
    begin = before[:-1] + np.arange(len(size))
    symbols[ranges(begin, size)] = np.unique(span_hashes(data, starts, ends), return_inverse=True)[1] + 1
    count = size - WIDTH + 1
    lowest = first_keys(symbols, np.repeat(table["least"].to_numpy(), size + 1), ranges(begin, count))
    number = np.repeat(np.arange(len(count)), count)
    edge = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (lowest[1:] != lowest[:-1]), [True]]))
    window = np.append(ranges(np.zeros(len(count), np.int64), count), 0)
    return number[edge[:-1]], window[edge[:-1]], window[edge[1:] - 1], lowest[edge[:-1]]


def split(column: pa.Array) -> Units:
    data, offsets = utf8(column)
    starts, ends, before = words(data, offsets)
    return Units(data, run_hashes(span_hashes(data, starts, ends), ANCHOR), before, starts, ends)


def remove_windows(df: DataFrame, key: str = "doc_id", text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """``df`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Every word that lies in a window of WIDTH words which also starts in a text
    with a smaller key is removed; windows are judged on the texts as given.
    ``kept_text`` has the other words, joined by one blank. Null, empty and short
    texts lose nothing. Rows with the same key don't affect each other; a row
    without a key comes after all others.
    """
    def start():
        def make(column: pa.Array, first: pa.Array, last: pa.Array) -> list[pa.Array]:
            data, offsets = utf8(column)
            starts, ends, before = words(data, offsets)
            left = ~covered(len(starts), before, first, last)
            total = np.append(0, np.cumsum(left))[before]
            # The bytes of the kept words, each with one blank behind it but for a text's last.
            keep_words = np.flatnonzero(left)
            size = ends[keep_words] - starts[keep_words] + 1
            data = np.append(data, np.uint8(32))
            at = ranges(starts[keep_words], size)
            joined = data[at]
            joined[np.cumsum(size) - 1] = 32
            end = np.append(0, np.cumsum(size))[total]
            texts = [joined[a:max(a, b - 1)].tobytes().decode() for a, b in zip(end[:-1].tolist(), end[1:].tolist())]
            return [pa.array(texts, pa.string()), pa.array(np.diff(before)), pa.array(np.diff(before) - np.diff(total))]
        return make

    return without_repeats(df, key, text, "kept_text string, n_words long, n_removed long", start, split, WIDTH, ANCHOR, SHARD_BYTES, index, True, keep)
