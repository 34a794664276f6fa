"""Phrases and their scores, against counting all word sequences."""

import os
import random
import sys

sys.path.insert(0, os.path.dirname(__file__))

import numpy as np
import pyarrow as pa

import brute
from chataudit.llm import collocations
from chataudit.session import prepare


def check(spark, rows, least, top):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    found = collocations.collocations(docs, least, top).collect()
    assert len(found) > 0 and set(map(tuple, found)) == brute.collocations(rows, least, top) and len(set(found)) == len(found)


def test_equals_brute_force_on_documents(spark, data_root, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 300_000)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("lang", "text")
    check(spark, [tuple(r) for r in docs.collect()], 8, 100)


def test_odd_rows(spark):
    """Made-up texts of few words with breaks, nulls, ties, repeated rows and signs."""
    rng = random.Random(2)
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(["a", "B", "b", "é", "c-d", "x\x1cy"]) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"])
                                                    for _ in range(rng.randint(0, 60)))) for _ in range(60)]
    check(spark, rows * 2 + [("en", None), ("en", ""), ("de", "one two"), (None, " .;! "), ("en", "b é b é " * 500)], 3, 40)
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).count() == 0


def test_a_word_makes_at_most_one_row():
    """In a made-up text in which all words but one are frequent, only the longest sequence from each word on is written."""
    shard, = collocations.shards(iter([pa.record_batch({"lang": ["en"], "text": ["a b c rare e f. a b c, g h i j k l"]})]))
    keys, first = np.unique(np.delete(shard.keys, 3), return_index=True)
    found, count = collocations.sequences(shard, keys, first + 1)
    word = dict(enumerate("abcefabcghijkl", 1)) | {0: ""}
    rows = {"".join(word[n] for n in column): c for column, c in zip(found.T.tolist(), count.tolist())}
    assert found.shape[1] == len(rows) and rows == {"abc": 2, "bc": 2, "ef": 1, "ghijk": 1, "hijkl": 1, "ijkl": 1, "jkl": 1, "kl": 1}


def test_workers_get_long_texts_in_small_batches(spark):
    sizes = prepare(spark).range(0, 40, 1, 1).selectExpr("repeat('long text ', 100000) text").mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")
    assert max(r.size for r in sizes.collect()) < 8_000_000
