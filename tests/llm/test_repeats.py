"""Operators on pairs and repeats, against brute-force versions."""

import os
import sys
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(__file__))

import brute
from chataudit.llm import jaccard, substrings, word_windows


@pytest.fixture(scope="module")
def some(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    return [tuple(r) for r in docs.collect()]


@pytest.mark.parametrize("operator, plain, columns", [
    (jaccard.near_duplicates, brute.near_duplicates, ["doc_id", "n_shingles", "component_id"]),
    (word_windows.remove_windows, brute.remove_windows, ["doc_id", "kept_text", "n_words", "n_removed"]),
    (substrings.remove_substrings, brute.remove_substrings, ["doc_id", "kept_bytes", "n_bytes", "n_removed", "n_spans"]),
])
def test_equals_brute_force(spark, some, operator, plain, columns):
    for rows in (brute.ODD, some):
        found = operator(brute.frame(spark, rows)).select(*columns).collect()
        assert Counter(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in found) == plain(rows)
    assert operator(brute.frame(spark, brute.ODD).limit(0)).count() == 0


def test_large_tiles_are_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 3)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[:i] + [f"new{i}"] + words[i:])) for i in range(20)]
    found = jaccard.near_duplicates(brute.frame(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == brute.near_duplicates(rows)


@pytest.mark.parametrize("module, operator, plain, columns", [
    (word_windows, "remove_windows", brute.remove_windows, ["doc_id", "kept_text", "n_words", "n_removed"]),
    (substrings, "remove_substrings", brute.remove_substrings, ["doc_id", "kept_bytes", "n_bytes", "n_removed", "n_spans"]),
])
def test_no_task_indexes_a_whole_frequent_anchor(spark, monkeypatch, module, operator, plain, columns):
    """A made-up passage in many texts, each with other words around it."""
    shard, index = 10_000, module.index

    def bounded(table):
        size = sum(map(len, table["body"].to_pylist()))
        assert size < 3 * shard, f"{size} bytes in one task"
        return index(table)

    monkeypatch.setattr(module, "SHARD_BYTES", shard)
    monkeypatch.setattr(module, "index", bounded)
    shared = " ".join(f"s{i * i}" for i in range(80))
    around = lambda i, side: " ".join(f"{side}{i * 7919 + j * j}" for j in range(40))
    rows = [(i, f"{around(i, 'a')} {shared} {around(i, 'b')}") for i in range(300)] + brute.ODD
    found = getattr(module, operator)(brute.frame(spark, rows)).select(*columns).collect()
    assert Counter(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in found) == plain(rows)
