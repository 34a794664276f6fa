"""Operators on single texts, against libraries, plain patterns and held-out labels."""

import os
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import brute
from chataudit.llm import boilerplate, bpe, decontaminate, private_data, pseudo_likelihood, quality, substrings, toxicity, word_windows

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_bpe_equals_the_library(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    odd = ["Hello  World's 123 Été İΣ <|endoftext|>x, a　b\x00c​ !!", "a\x1cb\x1d \x85q", "aaaa" * 500, "½²Ⅷ we'LL", None, ""]
    texts = spark.createDataFrame([(t,) for t in odd], "text string").unionAll(docs.select("text"))
    for row in bpe.encode(texts, TOKENIZER).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_quality_counts_and_verdicts(spark, docs, data_root):
    judged = quality.judge(docs.select("doc_id", "text").unionAll(brute.frame(spark).select("doc_id", "text")))
    for r in judged.collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == brute.counters(r["text"])
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    long = quality.judge(docs, keep=["doc_id"]).where("n_words >= 50").join(labels, "doc_id")
    assert long.where("(quality >= 0.5) = (label = 1)").count() >= 0.95 * long.count()
    assert quality.judge(docs.limit(0)).count() == 0
    clashing = docs.limit(5).select("text", F.lit("x").alias("n_words"), F.lit(1).alias("_words"), F.lit("y").alias("kept"), F.lit(2).alias("Quality"))
    assert {"text", "_words", "kept", "n_words", "quality"} <= set(quality.judge(clashing).columns)
    assert all(r["n_words"] == len(r["text"].split()) and r["kept"] == "y" for r in quality.judge(clashing).collect())


def test_quality_forgives_a_vote_that_is_often_wrong(spark):
    """Made-up texts: verses repeat two lines and are fine otherwise; junk is full of signs and of repeated words."""
    words = lambda i, n: " ".join(f"w{(i * 31 + k * 7) % 997:03}a" for k in range(n))
    prose = [(i, words(i, 60)) for i in range(300)]
    verses = [(i, f"one line\n{words(i, 60)}\none line\none line") for i in range(300, 340)]
    junk = [(i, "# $ % & " * 30) for i in range(340, 400)]
    judged = quality.judge(brute.frame(spark, prose + verses + junk)).collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] < 340) for r in judged)
    assert all(r["repeated_lines"] == 0 for r in judged if 300 <= r["doc_id"] < 340)


def test_windows_with_equal_hashes_are_told_apart(spark, monkeypatch):
    """Made-up texts of few words, with hashes cut to four bits."""
    monkeypatch.setattr(quality, "PLACE_BITS", 60)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("abcdefgh"[:rng.randint(2, 8)]) for _ in range(rng.randint(0, 90)))) for i in range(150)]
    for r in quality.counters(brute.frame(spark, rows)).collect():
        assert r["n_repeat_words"] == brute.counters(r["text"])[4]


def test_toxicity_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)), keep=["doc_id"])
    rows = scored.join(labels.where(held_out), "doc_id").select("toxicity", "toxic").collect()
    assert np.mean([(r["toxicity"] >= 0.5) == r["toxic"] for r in rows]) >= 0.95


def test_toxicity_learns_pairs_and_takes_odd_rows(spark):
    """Of two made-up words, only the pair is labelled."""
    kinds = [("glip", 0), ("dorn", 0), ("glip dorn", 1), ("plain", 0)]
    rows = [(i, f"{kinds[i % 4][0]} word{i % 7}", kinds[i % 4][1]) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert toxicity.score(table, machine).where("(toxicity >= 0.5) <> (toxic = 1)").count() == 0
    assert toxicity.score(brute.frame(spark), machine).where("toxicity BETWEEN 0 AND 1").count() == len(brute.ODD)


def test_toxicity_tells_terms_with_equal_low_bits_apart():
    """Of many made-up words, two have hashes that end in the same 20 bits."""
    words, seen = pa.array([f"w{i}" for i in range(5000)]), {}
    for word, term in zip(words.to_pylist(), toxicity.terms(words)[0].tolist()):
        if seen.setdefault(term % (1 << 20), (word, term)) != (word, term):
            break
    pair = [seen[term % (1 << 20)], (word, term)]
    machine = toxicity.FactorizationMachine(np.array([t for _, t in pair], np.uint32), 0.0, np.array([2.0, 1.0]), np.zeros((2, 4)))
    assert machine.score(pa.array([w for w, _ in pair])) == pytest.approx(1 / (1 + np.exp([-2.0, -1.0])))


def test_boilerplate_by_site(spark):
    rows = [(i, f"Menu\nown line {i}", "a") for i in range(20)] + [(99, "Menu\nother site", "b"), (98, None, "a"), (97, "", None), (96, "Menu", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in boilerplate.drop_boilerplate(table, ratio=0.5).collect()}
    assert found == {i: f"own line {i}" for i in range(20)} | {99: "Menu\nother site", 98: None, 97: "", 96: "Menu"}


def test_columns_with_any_name_stay(spark):
    """Made-up columns named like those that operators use on their way."""
    names = ["_lines", "_site", "lines", "site", "_starts", "_ends", "_row", "row", "starts", "_rare", "_own", "word"]
    table = brute.frame(spark).select("doc_id", "text", F.lit("s").alias("source"), *[F.lit(n).alias(n) for n in names])
    for found in (boilerplate.drop_boilerplate(table), substrings.remove_substrings(table), word_windows.remove_windows(table),
                  pseudo_likelihood.score(table)):
        rows = found.collect()
        assert len(rows) == len(brute.ODD) and all(r[n] == n for r in rows for n in names)


def test_many_numbers_in_one_text():
    """A made-up text of 40,000 phone numbers; the selected spans equal a comparison of all pairs on a short one."""
    class Trees:
        def score(self, rows):
            return (rows[:, 1] * 7 + rows[:, 2] * 3) % 10 / 10

    model = private_data.SpanModel(Trees(), [0.5] * 4)
    short = "+1 555 123 4567, 555-123-4567 and 10 . 0 . 0 . 1; " * 5
    for text in (short, short * 4000):
        known = private_data.checked_spans(text)
        chosen = sorted(model.select(text, known) + known)
        assert len(chosen) > len(known) > 0
    known = private_data.checked_spans(short)
    meets = lambda s, spans: any(s[0] < e and b < s[2] for b, _, e in spans)
    free = [s for s in private_data.proposals(short) if not meets(s, known)]
    scores, expected = Trees().score(np.array([private_data.features(short, *s) for s in free], float)), []
    for i in np.argsort(-scores, kind="stable"):
        if scores[i] >= 0.5 and not meets(free[i], expected):
            expected.append(free[i])
    assert model.select(short, known) == expected


def test_benchmark_items_are_found(spark, docs, data_root):
    items = spark.read.parquet(os.path.join(data_root, "sf0.01", "benchmark.parquet"))
    plain = lambda t: f" {' '.join(re.findall(r'\w+', t.lower()))} "
    texts = {r["item_id"]: plain(r["text"]) for r in items.collect()}
    expected = {(r["doc_id"], i) for r in docs.collect() for i, t in texts.items() if t in plain(r["text"])}
    found = decontaminate.leaks(docs, items).collect()
    assert expected and {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert decontaminate.leaks(brute.frame(spark), items).count() == decontaminate.leaks(docs, items.limit(0)).count() == 0


def test_checked_spans_equal_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def passes(kind, span):
        digits = private_data.digits_of(span)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in span.split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and private_data.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15)

    assert private_data.luhn("4111111111111111") and not private_data.luhn("4111111111111112")
    choose = random.Random(3)
    for _ in range(20_000):
        text = "".join(choose.choice("0123456789@..+-- ()ab_%4") for _ in range(choose.randint(1, 60)))
        assert private_data.checked_spans(text) == sorted(
            (m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if passes(k, m[0]))


def test_model_adds_spans_in_other_formats(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    model = private_data.train(docs)
    # A test number of card networks, and text made up for this test.
    rows = spark.createDataFrame([(1, "pay with 4111.1111.1111.1111 today"), (2, "mail a@b.example.com"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(x) for x in r["private"]] for r in private_data.find(rows, model).collect()}
    assert found[2] == [("email", 5, 20, True)] and found[3] == []
    assert found[1] == [("card", 9, 28, False)]
    # Test numbers again, with another number beside them.
    for text, spans in (("card 4111 1111 1111 1111 12/25", {(5, 2, 24)}), ("call 555-123-4567 555-987-6543", {(5, 3, 17), (18, 3, 30)})):
        assert spans <= set(private_data.proposals(text))
    assert model.select("card 4111 1111 1111 1111 12/25", []) == [(5, 2, 24)]


def test_model_learns_rare_kinds(spark):
    """Made-up texts, of which one in 500 has an IP address."""
    rows = [(i, f"host 10.{i % 7}.3.{i // 120} is up" if i % 500 == 0 else f"user{i}@example.com wrote on 2024-01-{i % 28 + 1}") for i in range(30_000)]
    model = private_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.select("host 10 . 4 . 3 . 77 is up", []) == [(5, 1, 20)]


def test_likelihood_prefers_real_word_order(spark, docs):
    """Texts of the corpus score higher than the same words shuffled."""
    texts = docs.where(F.size(F.split("text", " ")) > 100).select("doc_id", "text")
    shuffled = texts.select((-1 - F.col("doc_id")).alias("doc_id"), F.array_join(F.shuffle(F.split("text", " "), F.lit(1)), " ").alias("text"))
    vocabulary = pseudo_likelihood.Vocabulary(pseudo_likelihood.count_words(texts.select("text")))
    network = pseudo_likelihood.train(texts.select("text"), vocabulary)

    def mean(frame):
        word, before = pseudo_likelihood.word_hashes(pa.array([r["text"] for r in frame.collect()]))
        number = vocabulary.numbers(word)
        return network.log_probability(vocabulary.contexts(word, number, before), vocabulary.cls[number]).mean()

    assert mean(texts) > mean(shuffled)
    scored = pseudo_likelihood.score(brute.frame(spark)).collect()
    assert len(scored) == len(brute.ODD) and all((r["n_words"] == 0) == (r["per_word"] is None) for r in scored)


def test_likelihood_learns_every_place(spark):
    """In made-up texts of 16 words in a fixed order, each word follows from those around it."""
    cycle = [f"w{i}" for i in range(16)]
    texts = spark.createDataFrame([(i, " ".join(cycle * 50)) for i in range(400)], "doc_id long, text string")
    # Each word has a class of its own, so the rest of its probability is one.
    assert pseudo_likelihood.score(texts).where("per_word < -0.5").count() == 0


def test_likelihood_counts_each_of_many_words(spark):
    """Made-up texts of one word: of 300,100 rare words, most occur twice and score higher by log 2."""
    word = F.when(F.col("id") < 300_000, F.concat(F.lit("a"), "id")).otherwise(F.concat(F.lit("b"), "id")).alias("text")
    texts = spark.range(300_100).select(word).unionAll(spark.range(300_000).select(word)).unionAll(spark.range(9000).select(F.lit("the")))
    scores = pseudo_likelihood.score(texts).groupBy(F.substring("text", 1, 1).alias("kind")).agg(F.min("log_likelihood").alias("low"), F.max("log_likelihood").alias("high"))
    found = {r["kind"]: (r["low"], r["high"]) for r in scores.collect()}
    assert found["a"] == pytest.approx((found["b"][0] + np.log(2),) * 2, abs=1e-4)
    assert found["b"][0] == pytest.approx(found["b"][1], abs=1e-4)


def test_labels_that_no_word_tells_apart(spark):
    """Made-up texts that are the same under both labels: every text gets one score."""
    docs = spark.createDataFrame([(i, "one two three") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    machine = toxicity.train(docs, labels)
    assert {round(r.toxicity, 3) for r in toxicity.score(docs, machine).collect()} == {0.5}
