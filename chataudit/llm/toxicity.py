"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its distinct lower-case words and their first letters, as
32-bit hashes. Each term has a weight and a short vector; the product of two
vectors is the weight of the pair, so a pair can count for more, or less, than
its parts. Terms are chosen and weighted on a bounded sample of labelled texts.
All texts are scored whole, row by row, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.llm.text import SIGNS, span_hashes, utf8, with_text_columns, words

#: Bytes at the start of a word that are terms of their own, if the word is longer.
STEMS = (4, 5, 6)


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and stems of a text column, and the row of each."""
    data, offsets = utf8(pc.utf8_lower(column))
    starts, ends, before = words(data, offsets, SIGNS)
    row = np.repeat(np.arange(len(column)), np.diff(before))
    longer = [np.flatnonzero(ends - starts > n) for n in STEMS]
    hashes = span_hashes(data, np.concatenate([starts, *(starts[i] for i in longer)]),
                         np.concatenate([ends, *(starts[i] + n for i, n in zip(longer, STEMS))]))
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    hashes[len(starts):] ^= np.uint32(0x5BD1E995)  # a stem isn't the word of the same letters
    return hashes, np.concatenate([row, *(row[i] for i in longer)])


@dataclass
class FactorizationMachine:
    """Weights of the chosen terms; ``score`` gives the probability of label 1."""

    hashes: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, term: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """``term`` and ``row``: distinct pairs, by number."""
        linear = np.bincount(row, self.weights[term], rows)
        pairs = np.zeros(rows)
        for v in self.vectors.T:
            pairs += np.bincount(row, v[term], rows) ** 2 - np.bincount(row, v[term] ** 2, rows)
        return self.bias + linear + pairs / 2

    def score(self, column: pa.Array) -> np.ndarray:
        hashes, row = terms(column)
        order = np.argsort(self.hashes)
        at = np.searchsorted(self.hashes[order], hashes)
        known = np.flatnonzero(at < len(order))
        term = order[at[known]]
        same = self.hashes[term] == hashes[known]
        pairs = np.unique(row[known[same]] * len(self.hashes) + term[same])
        logits = self.logits(pairs % max(1, len(self.hashes)), pairs // max(1, len(self.hashes)), len(column))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(features: list[np.ndarray], labels: np.ndarray, most: int = 4096, factors: int = 4,
        rounds: int = 300, rate: float = 0.05, decay: float = 1e-3, seed: int = 0) -> FactorizationMachine:
    """Choose the terms whose share differs clearly between the labels, and fit their weights.

    ``features``: the distinct term hashes of each text. At most ``most`` terms
    are kept, those that differ most. Full-batch gradient steps (Adam) on the
    logistic loss. Without texts of both labels, or terms that tell them apart, the
    machine gives one score to all.
    """
    labels = np.asarray(labels, float)
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    found, term = np.unique(np.concatenate([np.zeros(0, np.uint32), *features]), return_inverse=True)
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    bias = float(np.log((toxic + 0.5) / (clean + 0.5)))
    if not toxic or not clean:
        return FactorizationMachine(found[:0].astype(np.uint32), bias, np.zeros(0), np.zeros((0, factors)))
    n, n_toxic = np.bincount(term, minlength=len(found)), np.bincount(term, labels[row], len(found))
    share = (n + 1) / (len(labels) + 2)
    z = (n_toxic / toxic - (n - n_toxic) / clean) / np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    chosen = np.argsort(-np.abs(z), kind="stable")[:most]
    chosen = chosen[np.abs(z[chosen]) >= 5]
    if not len(chosen):
        return FactorizationMachine(found[:0].astype(np.uint32), bias, np.zeros(0), np.zeros((0, factors)))
    number = np.full(len(found), -1)
    number[chosen] = np.arange(len(chosen))
    term, row = number[term], row[number[term] >= 0]
    term = term[term >= 0]

    random = np.random.default_rng(seed)
    machine = FactorizationMachine(found[chosen], bias, np.zeros(len(chosen)), random.normal(0, 0.01, (len(chosen), factors)))
    parts = np.column_stack([machine.weights, machine.vectors])
    mean, square = np.zeros_like(parts), np.zeros_like(parts)
    for step in range(1, rounds + 1):
        machine.weights, machine.vectors = parts[:, 0], parts[:, 1:]
        error = 1 / (1 + np.exp(-np.clip(machine.logits(term, row, len(labels)), -30, 30))) - labels
        machine.bias -= rate * error.mean()
        slope = np.empty_like(parts)
        slope[:, 0] = np.bincount(term, error[row], len(chosen))
        for k, v in enumerate(machine.vectors.T):
            others = np.bincount(row, v[term], len(labels))[row] - v[term]
            slope[:, k + 1] = np.bincount(term, error[row] * others, len(chosen))
        slope = slope / len(labels) + decay / len(chosen) * parts
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        parts = parts - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    machine.weights, machine.vectors = parts[:, 0].copy(), parts[:, 1:].copy()
    return machine


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = 10_000) -> FactorizationMachine:
    """Fit a machine on at most ``sample`` rows of ``labels`` (by hash of the key) and their texts.

    The sampled keys and the terms of their texts are all that reaches the
    driver. Rows without a key or label are passed over; of a key's repeated
    labels the highest counts.
    """
    chosen = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).dropna()
              .groupBy("_key").agg(F.max("_label").alias("_label")).orderBy(F.xxhash64("_key"), "_key").limit(sample))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")

    def distinct_terms():
        def make(column: pa.Array) -> list[pa.Array]:
            hashes, row = terms(column)
            pairs = np.unique((row.astype(np.uint64) << np.uint64(32)) | hashes)
            ends = np.searchsorted(pairs >> np.uint64(32), np.arange(len(column)), "right")[:-1]
            return [pa.array([x.tobytes() for x in np.split(pairs.astype(np.uint32), ends)], pa.binary())]
        return make

    rows = with_text_columns(texts, "_text", "terms binary", distinct_terms, keep=["_label"]).collect()
    return fit([np.frombuffer(r["terms"], np.uint32) for r in rows], np.array([r["_label"] for r in rows]))


def score(df: DataFrame, machine: FactorizationMachine, text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """``df`` with ``toxicity``, from 0 to 1. Null and empty texts get the score of a text without known terms."""
    return with_text_columns(df, text, "toxicity double", lambda: lambda column: [pa.array(machine.score(column), pa.float64())], keep)
