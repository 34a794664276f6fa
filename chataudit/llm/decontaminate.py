"""Benchmark items that leaked into training texts, found by BM25 and verified.

The test items form an inverted index with block maxima. Every window of every
training text is a query. As in WAND, a window's items are scored only if upper
bounds say that they can reach the threshold: first a bound for each block of
items, from the block's largest weights, then the exact score of its items.

Weights are scaled so that an item scores 1 against itself. The threshold is
thus the share of an item that a window must hold, and all items above it are
retrieved. A hit counts if both the item's question (its text up to the last
sentence) and its answer (the rest) overlap with the window in order.

Only the index is sent to the executors, in blocks of at most ITEMS items; the
training texts are read once for each block and aren't shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.llm.text import SIGNS, ranges, run_hashes, slices, span_hashes, utf8, words

#: Items whose index is sent to the executors at a time.
ITEMS = 20_000

#: Items whose largest weights are kept together.
BLOCK = 16

#: BM25: saturation of repeated terms and weight of an item's length.
K1, B = 1.2, 0.75

#: Words that must follow each other to count as overlap.
RUN = 3


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lower-case words, and how many precede each row."""
    data, offsets = utf8(pc.utf8_lower(texts))
    starts, ends, before = words(data, offsets, SIGNS)
    return span_hashes(data, starts, ends), before


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text up to its last sentence, and the last sentence; of one sentence, its two halves."""
    cut = [m.end() for m in re.finditer(r"[.?!:;\n]\s+(?=\S)", text)]
    if cut:
        return text[:cut[-1]], text[cut[-1]:]
    parts = text.split()
    return " ".join(parts[:len(parts) // 2]), " ".join(parts[len(parts) // 2:])


class ItemIndex:
    """Inverted index of test items: terms, their postings, and block maxima."""

    def __init__(self, ids: list[int], texts: list[str], threshold: float):
        self.ids, self.threshold = np.array(ids, np.int64), threshold
        hashes, before = word_hashes(pa.array(texts, pa.string()))
        length = np.diff(before)
        item = np.repeat(np.arange(len(ids)), length)
        self.terms, term = np.unique(hashes, return_inverse=True)
        pair, tf = np.unique(term * len(ids) + item, return_counts=True)
        term, self.item = pair // len(ids), pair % len(ids)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (len(ids) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[self.item] / max(1, length.sum() / max(1, len(ids)))))
        self.weight = weight / np.bincount(self.item, weight, len(ids))[self.item]
        self.begin = np.searchsorted(term, np.arange(len(self.terms) + 1))

        # Frequent terms open no item, as long as they can't reach the threshold without a rarer one.
        by_item = np.lexsort((-df[term], self.item))
        total = np.cumsum(self.weight[by_item])
        first = np.searchsorted(self.item[by_item], self.item[by_item])
        without = total - (total - self.weight[by_item])[first]
        opens = np.zeros(len(self.terms), bool)
        opens[term[by_item[without >= 0.8 * threshold]]] = True
        self.opens = opens
        self.rest = np.bincount(self.item, np.where(opens[term], 0, self.weight), len(ids))

        # Block maxima: for each opening term and block, the largest weight of an item there.
        blocks = -(-len(ids) // BLOCK)
        key = term * blocks + self.item // BLOCK
        order = np.lexsort((-self.weight, key))
        order = order[np.append(True, np.diff(key[order]) != 0)] if len(key) else order
        self.block, self.block_weight = key[order] % blocks if blocks else key, self.weight[order]
        self.block_begin = np.searchsorted(key[order], np.arange(len(self.terms) + 1) * blocks)
        self.block_rest = np.maximum.reduceat(self.rest, np.arange(0, len(ids), BLOCK)) if len(ids) else self.rest
        self.window = 2 * max(8, int(length.max(initial=0)))
        self.parts = [[self.runs(part) for part in question_and_answer(t)] for t in texts]

    @staticmethod
    def runs(text: str) -> tuple[int, np.ndarray]:
        """The distinct runs of RUN words (or of all, if there are fewer), and how long they are."""
        hashes = word_hashes(pa.array([text], pa.string()))[0]
        k = max(1, min(RUN, len(hashes)))
        return k, np.unique(run_hashes(hashes, k))

    def search(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows and items whose score reaches the threshold, and the scores.

        A window is the run of words from ``starts`` to ``ends`` of ``hashes``.
        """
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        place = np.flatnonzero(self.terms[at] == hashes)
        lo, hi = np.searchsorted(place, starts), np.searchsorted(place, ends)
        window = np.repeat(np.arange(len(starts)), hi - lo)
        term = at[place[ranges(lo, hi - lo)]]
        pair = np.unique(window * len(self.terms) + term)
        window, term = pair // len(self.terms), pair % len(self.terms)

        opening = self.opens[term]
        n = np.diff(self.block_begin)[term[opening]]
        posting = ranges(self.block_begin[term[opening]], n)
        blocks = len(self.block_rest)
        key, which = np.unique(np.repeat(window[opening], n) * blocks + self.block[posting], return_inverse=True)
        bound = np.bincount(which, self.block_weight[posting], len(key)) + self.block_rest[key % blocks]
        key = key[bound >= self.threshold - 1e-9]

        # Exact scores of the items in the blocks left, from all terms of their windows.
        alive = np.isin(window, key // blocks)
        window, term = window[alive], term[alive]
        n = np.diff(self.begin)[term]
        posting = ranges(self.begin[term], n)
        window, item = np.repeat(window, n), self.item[posting]
        alive = np.isin(window * blocks + item // BLOCK, key)
        pair, which = np.unique(window[alive] * len(self.ids) + item[alive], return_inverse=True)
        score = np.bincount(which, self.weight[posting[alive]], len(pair))
        pair, score = pair[score >= self.threshold - 1e-9], score[score >= self.threshold - 1e-9]
        return pair // len(self.ids), pair % len(self.ids), score

    def matches(self, texts: pa.Array, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """Row, item, score and overlap with question and answer of each verified hit, the best window of each item."""
        hashes, before = word_hashes(texts)
        if not len(hashes) or not len(self.ids):
            return []
        step = self.window // 2
        count = np.maximum(1, -(-(np.diff(before) - step) // step))
        row = np.repeat(np.arange(len(texts)), count)
        starts = before[:-1][row] + step * ranges(np.zeros(len(count), np.int64), count)
        ends = np.minimum(starts + self.window, before[1:][row])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for window, item, score in zip(*self.search(hashes, starts, ends)):
            inside = hashes[starts[window]:ends[window]]
            shares = [np.isin(part, run_hashes(inside, k)).mean() if len(part) else 1.0 for k, part in self.parts[item]]
            if min(shares) >= overlap:
                key = (int(row[window]), int(item))
                best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (float(score), *map(float, shares)))
        return [(r, int(self.ids[i]), *found) for (r, i), found in best.items()]


def indexes(items: DataFrame, item_key: str = "item_id", item_text: str = "text", threshold: float = 0.7) -> Iterator[ItemIndex]:
    """Indexes of all test items, ITEMS at a time."""
    ids, parts = [], []
    for row in items.select(F.col(item_key).cast("long"), F.col(item_text)).dropna().toLocalIterator():
        ids.append(row[0])
        parts.append(row[1])
        if len(ids) == ITEMS:
            yield ItemIndex(ids, parts, threshold)
            ids, parts = [], []
    yield ItemIndex(ids, parts, threshold)


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = 0.7, overlap: float = 0.6) -> DataFrame:
    """The rows of ``docs`` with no test item in their text, found like ``leaks``.

    Rows are dropped where their texts are read, so no text is shuffled, and
    repeated or missing ids don't matter. Null and empty texts stay.
    """
    number = docs.columns.index(text)
    for index in indexes(items, threshold=threshold):
        def run(batches, shared=docs.sparkSession.sparkContext.broadcast(index)):
            for part in slices(batches, text):
                clean = np.ones(part.num_rows, bool)
                clean[[found[0] for found in shared.value.matches(part.column(number), overlap)]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
          item_text: str = "text", threshold: float = 0.7, overlap: float = 0.6) -> DataFrame:
    """One row for each text and test item in it: ``key``, ``item_id`` and how well they match.

    ``score`` is the BM25 share of the item found in one window of the text;
    ``question`` and ``answer`` are the shares of their word runs found there.
    Texts and items that are null or without words match nothing. Repeated rows
    of ``docs`` are reported once each.
    """
    schema = docs.select(F.col(key)).sparkSession.createDataFrame(
        [], "item_id long, score double, question double, answer double").schema
    schema = type(schema)([docs.schema[key], *schema.fields])
    texts = docs.select(F.col(key), F.col(text).alias("_text"))

    def search(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches):
            for part in slices(batches, "_text"):
                found = shared.value.matches(part.column(1), overlap)
                if found:
                    rows, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *map(pa.array, columns)], schema.names)

        return texts.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(search, indexes(items, item_key, item_text, threshold)))
