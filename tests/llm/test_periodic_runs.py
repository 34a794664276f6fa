"""Periodic runs of words, against a brute-force search."""

import os
import random
import sys
from collections import Counter

sys.path.insert(0, os.path.dirname(__file__))

import brute
from chataudit.llm import periodic_runs


def periodic_texts(n: int) -> list:
    """Made-up texts of repeated word groups, some within others."""
    rng = random.Random(5)
    texts = []
    for _ in range(n):
        words = []
        while rng.random() < 0.85:
            words += [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 9))] * rng.randint(1, 9)
        texts.append(" ".join(words))
    return texts


def test_equals_brute_force(spark):
    rows = [*brute.ODD, *enumerate(periodic_texts(300)), (1, "one two three " * 900 + "one two")]
    docs = brute.frame(spark, rows).withColumnRenamed("row", "runs")
    found = periodic_runs.collapse_runs(docs, keep=["doc_id", "text", "source", "runs"])
    assert found.columns == ["doc_id", "text", "source", "runs", "collapsed"]
    got = Counter((r.text, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect())
    plain = {text: brute.collapse_runs(text) for _, text in rows}
    assert got == Counter((text, tuple(plain[text][0]), plain[text][1]) for _, text in rows)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_few_places_at_a_time(monkeypatch):
    """Blocks of places give what all places together give."""
    monkeypatch.setattr(periodic_runs, "BLOCK", 7)
    import numpy as np
    for text in periodic_texts(100):
        words = text.split()
        symbols = np.array([1000, *(ord(w) for w in words), 1001])
        runs = periodic_runs.find_runs(symbols, np.array([1]), np.array([len(words)]))
        assert sorted((s - 1, e - s, q) for s, e, q in runs.tolist()) == sorted(brute.periodic_runs(words))
