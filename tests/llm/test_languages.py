"""Language identification: held-out accuracy, exact letter runs, and odd rows made up for the tests."""

import os
import sys

import numpy as np
import pyarrow as pa

sys.path.insert(0, os.path.dirname(__file__))

import brute
from chataudit.llm import languages, queries


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = queries.read(spark, folder).select("doc_id", "lang").where("lang is not null")
    rows = queries.identify_languages(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_letter_runs_of_each_text():
    texts = ["Ab, cd", None, "", "x", "É1é  ÉÉ", "12 34", "a\nb" * 40]
    runs, before = languages.letter_runs(pa.array(texts))
    for k, text in enumerate(texts):
        plain = " ".join(["", *"".join(c if c.isalpha() else " " for c in (text or "").lower()).split(), ""]).encode()
        if not plain.strip():
            plain = b" "
        expected = [int.from_bytes(plain[i:i + languages.RUN], "big") for i in range(len(plain) - languages.RUN + 1)]
        assert runs[before[k]:before[k + 1]].tolist() == expected


def test_counts_are_those_of_separate_filters():
    """More languages than a byte has bits; each one's filter answers for itself."""
    rng = np.random.default_rng(1)
    names = [f"l{i}" for i in range(11)]
    cells = rng.integers(0, 256, (64, 2)).astype(np.uint8)
    filters = languages.Filters(names, cells)
    runs, before = rng.integers(0, 1 << 40, 50).astype(np.uint64), np.array([0, 20, 20, 50])
    bits = np.unpackbits(cells, axis=1)[:, :11]
    known = np.logical_and.reduce([bits[m] for m in languages.marks(runs, 64)])
    assert filters.counts(runs, before).tolist() == [known[a:b].sum(axis=0).tolist() for a, b in zip(before, before[1:])]
    assert np.allclose(filters.chance(), bits.mean(axis=0) ** languages.MARKS)


def test_odd_rows(spark):
    rows = [("the cat sat on the mat " * 3, "en"), ("le chat est sur la table " * 3, "fr"), ("le chat et la souris", "fr"),
            ("the dog", None), (None, "de"), ("", "en"), ("1234 !?", "fr"), ("zzz", "en"), ("the cat", "en"), ("the cat", "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, lang_pred int")
    found = languages.identify(docs, languages.train(docs))
    assert found.columns == ["text", "lang", "lang_pred", "score"]
    got = [(r.text, r.lang_pred) for r in found.collect()]
    assert sorted(got, key=str) == sorted(
        [(t, "und" if not t or t.startswith("1") else "fr" if t.startswith("le") else "en") for t, _ in rows], key=str)
    nothing = languages.train(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(docs, nothing).collect()} == {"und"}
    assert languages.identify(docs.limit(0), nothing).count() == 0
    assert brute.frame(spark).transform(languages.identify, nothing).count() == len(brute.ODD)
