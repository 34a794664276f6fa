"""Long repeated byte strings, found with a family of suffix arrays of growing size.

In each shard, passages arrive in batches. A batch gets a sorted array of its
windows (the suffixes of its passages, by their first WIDTH bytes). It is scanned
against the arrays that are there already, which marks the windows on both sides
that match. Then it joins the family: two arrays of equal rank merge into one of
the next, so each window is merged a logarithmic number of times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chataudit.llm.passages import Units, covered, without_repeats
from chataudit.llm.text import byte_runs, ranges, utf8

WIDTH = 200

#: Bytes that choose a window's anchor.
ANCHOR = 32

#: Bytes of passages that a task indexes; its windows take up to 200 times as much.
SHARD_BYTES = 1_500_000

#: Passages that get an array of their own at first.
BATCH = 4096


class SuffixArray:
    """Windows in order, where each came from, and whether it occurs elsewhere."""

    def __init__(self, windows: np.ndarray, source: np.ndarray, repeats: np.ndarray, rank: int = 0):
        self.windows, self.source, self.repeats, self.rank = windows, source, repeats, rank

    @classmethod
    def of(cls, bodies: list[bytes], copies: np.ndarray, first: int) -> "SuffixArray":
        """The array of a batch whose windows are numbered from ``first``."""
        data = np.frombuffer(b"".join(bodies), np.uint8)
        size = np.array([len(b) for b in bodies])
        count = size - WIDTH + 1
        starts = ranges(np.cumsum(size) - size, count)
        windows = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[starts].view(f"S{WIDTH}").ravel()
        order = np.argsort(windows, kind="stable")
        windows = windows[order]
        equal = windows[1:] == windows[:-1]
        repeats = np.repeat(copies > 1, count)[order]
        repeats[1:] |= equal
        repeats[:-1] |= equal
        return cls(windows, first + order, repeats)

    def scan(self, other: "SuffixArray") -> np.ndarray:
        """Mark the windows that both arrays have; returns where each of the other's belongs in this one."""
        place = np.searchsorted(self.windows, other.windows)
        near = np.minimum(place, len(self.windows) - 1)
        found = self.windows[near] == other.windows
        other.repeats |= found
        self.repeats[near[found]] = True  # of equal windows in one array, all are marked already
        return place

    def merged(self, other: "SuffixArray", place: np.ndarray) -> "SuffixArray":
        """Both arrays in one; ``place`` is what ``scan`` returned."""
        at = place + np.arange(len(place))
        own = np.ones(len(self.windows) + len(place), bool)
        own[at] = False
        parts = []
        for a, b in ((self.windows, other.windows), (self.source, other.source), (self.repeats, other.repeats)):
            both = np.empty(len(own), a.dtype)
            both[own], both[at] = a, b
            parts.append(both)
        return SuffixArray(*parts, self.rank + 1)


def index(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The runs of windows in a shard's passages that also start elsewhere."""
    family: list[SuffixArray] = []
    total = 0
    for part in (table.slice(i, BATCH) for i in range(0, table.num_rows, BATCH)):
        new = SuffixArray.of(part["body"].to_pylist(), part["copies"].to_numpy(), total)
        total += len(new.windows)
        places = [level.scan(new) for level in family]
        while family and family[-1].rank <= new.rank:
            level = family.pop()
            new = level.merged(new, places.pop() if places else level.scan(new))
            places = []
        family.append(new)
    repeats = np.zeros(total, np.int8)
    for level in family:
        repeats[level.source] = level.repeats
    # A run starts where repeats begin or the passage does, and ends likewise.
    count = pc.binary_length(table["body"]).to_numpy() - WIDTH + 1
    begin = np.cumsum(count) - count
    before, after = np.append(0, repeats[:-1]), np.append(repeats[1:], 0)
    before[begin] = after[begin - 1] = 0
    first, last = np.flatnonzero((repeats == 1) & (before == 0)), np.flatnonzero((repeats == 1) & (after == 0))
    number = np.searchsorted(begin, first, "right") - 1
    return number, first - begin[number], last - begin[number], np.full(len(first), -1 << 63)


def split(column: pa.Array) -> Units:
    data, offsets = utf8(column)
    places = np.arange(len(data))
    return Units(data, byte_runs(data, ANCHOR), offsets, places, places + 1)


def remove_substrings(df: DataFrame, key: str = "doc_id", text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """``df`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte (of the text in UTF-8) that lies in a string of WIDTH bytes which
    also starts anywhere else, in the same text or another, is removed; strings
    are judged on the texts as given. ``n_spans`` counts the removed runs. Null
    and empty texts, and texts under WIDTH bytes, lose nothing. Repeated rows are
    copies of each other.
    """
    def start():
        def make(column: pa.Array, starts: pa.Array, ends: pa.Array) -> list[pa.Array]:
            data, begin = utf8(column)
            gone = covered(len(data), begin, starts, ends)
            before = np.append(0, np.cumsum(gone))
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            edge = begin[:-1][np.diff(begin) > 0]
            first[edge] = gone[edge]
            spans = np.append(0, np.cumsum(first))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())]
            return [pa.array(kept, pa.binary()), pa.array(np.diff(begin)), pa.array(np.diff(before[begin])), pa.array(np.diff(spans[begin]))]
        return make

    return without_repeats(df, key, text, "kept_bytes binary, n_bytes long, n_removed long, n_spans long", start, split, WIDTH, ANCHOR, SHARD_BYTES, index, False, keep)
