"""Phrases whose words occur together far more often than chance has it.

A phrase can't be frequent unless all its words are. So a first pass counts words,
and each task gets a list of the frequent ones. A second pass goes through the
texts and writes, for each frequent word, the numbers of that word and of the
frequent ones right behind it. Sorted by these numbers, all occurrences of a phrase
stand together, and those of its longer forms within them. So every word makes at
most one row, whatever its phrases have in common.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chataudit.llm.text import LOWER, join_words, materialize, mixed, slices, span_hashes, utf8, words

#: Words of the longest phrases.
LONGEST = 5

#: Bytes of text in which equal word sequences are counted before they leave a task.
SHARD_BYTES = 8_000_000

#: Parts of a language whose best phrases are found on their own first.
PARTS = 64

#: Bytes that end a piece of text, and those that separate words.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SEPARATORS = BREAKS | np.isin(np.arange(256), list(b" \t"))


@dataclass
class Shard:
    """The words of several texts: their bytes, text number and key, and whether each is followed by another in its piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    keys: np.ndarray
    joined: np.ndarray
    langs: pa.Array


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Batches of the columns ``lang`` and ``text``, a few megabytes at a time."""
    held, size = [], 0
    for part in slices(batches, "text"):
        held.append(split(part))
        size += len(held[-1].data)
        if size >= SHARD_BYTES:
            yield merge(held)
            held, size = [], 0
    if held:
        yield merge(held)


def merge(parts: "list[Shard]") -> Shard:
    """Several slices as one shard. Words are found slice by slice, which takes far more memory than their places."""
    byte, row = (np.cumsum([0] + [len(x) for x in column]) for column in ([p.data for p in parts], [p.langs for p in parts]))
    moved = lambda name, by: np.concatenate([getattr(p, name) + n for p, n in zip(parts, by)])
    whole = lambda name: np.concatenate([getattr(p, name) for p in parts])
    return Shard(whole("data"), moved("starts", byte), moved("ends", byte), moved("text", row), whole("keys"), whole("joined"),
                 pa.concat_arrays([p.langs for p in parts]))


def split(batch: pa.RecordBatch) -> Shard:
    data, offsets = utf8(batch.column(1))
    data = LOWER[data]
    starts, ends, before = words(data, offsets, SEPARATORS)
    breaks = np.append(0, np.cumsum(BREAKS[data]))
    text = np.repeat(np.arange(batch.num_rows), np.diff(before))
    joined = np.append((text[1:] == text[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]]), False)[:len(starts)]
    langs = batch.column(0)
    return Shard(data, starts, ends, text, word_keys(data, starts, ends, langs, text), joined, langs)


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, langs: pa.Array, row: np.ndarray) -> np.ndarray:
    """A key for each word, whose language is in its ``row`` of ``langs``. The same word is another one in another language."""
    names, at = utf8(langs)
    return mixed(span_hashes(data, starts, ends) + mixed(span_hashes(names, at[:-1], at[1:]))[row])


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a shard. The empty word counts all words of a language."""
    names = ["lang", "phrase", "a"]
    for s in shards(batches):
        langs, total = np.unique(np.array(s.langs.to_pylist(), object)[s.text], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array([""] * len(langs), pa.string()), pa.array(total)], names)
        _, first, count = np.unique(s.keys, return_index=True, return_counts=True)
        word = join_words(s.data, s.starts[first], s.ends[first], np.arange(len(first) + 1))
        yield pa.RecordBatch.from_arrays([s.langs.take(pa.array(s.text[first])).cast(pa.string()), word, pa.array(count)], names)


def sequences(s: Shard, keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of up to LONGEST words from each word on, and how often each such sequence occurs.

    ``numbers`` has a number from 1 on for each of the sorted ``keys``. A sequence ends, and is filled up with 0, before a word that isn't in ``keys``
    and at the end of a piece. Those of one word are left out.
    """
    place = np.minimum(np.searchsorted(keys, s.keys), len(keys) - 1)
    number = np.where(keys[place] == s.keys, numbers[place], 0)
    row = np.flatnonzero((number > 0) & s.joined & (np.append(number[1:], 0)[:len(number)] > 0))
    found = np.zeros((LONGEST, len(row)), np.int64)
    found[0], found[1] = number[row], number[row + 1]
    going = np.arange(len(row))
    for k in range(2, LONGEST):
        going = going[s.joined[row[going] + k - 1]]
        found[k, going] = number[row[going] + k]
        going = going[found[k, going] > 0]
    digest = np.zeros(len(row), np.uint64)
    for column in found:
        digest = mixed(digest + column.view(np.uint64))
    # Equal sequences stand together now, next to those that begin alike, which compresses well.
    # Should different ones share these bits, some are counted in several rows.
    found = found[:, np.argsort((found[0] << 43).view(np.uint64) + (found[1] << 22).view(np.uint64) + (digest >> np.uint64(42)))]
    first = np.flatnonzero(np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))[:len(row)])
    return found[:, first], np.diff(np.append(first, len(row)))


def phrase_counts(df: DataFrame, least: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``a``: each phrase of up to LONGEST words with ``a >= least`` occurrences.

    The empty phrase, with no words, counts all words of a language.
    """
    texts = df.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text")).where("text is not null")
    single = materialize(texts.mapInArrow(word_counts, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
                         .where((F.col("a") >= least) | (F.col("phrase") == "")), "word-counts")
    # The most frequent words get the smallest numbers, which take the least room.
    frequent = single.where("phrase != ''").toArrow().sort_by([("a", "descending")])
    data, at = utf8(frequent["phrase"])
    keys = word_keys(data, at[:-1], at[1:], frequent["lang"], np.arange(len(frequent)))
    order = np.argsort(keys)
    shared = df.sparkSession.sparkContext.broadcast((keys[order], order + 1, frequent))

    def emit(batches):
        keys, numbers, _ = shared.value
        for s in shards(batches) if len(keys) else ():
            found, count = sequences(s, keys, numbers)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found[0] << 32 | found[1], found[2] << 32 | found[3], found[4], count)],
                                             ["head", "middle", "last", "a"])

    def add_up(batches):
        langs, (data, at) = shared.value[2]["lang"].combine_chunks(), utf8(shared.value[2]["phrase"])
        # ``join_words`` reads the byte behind a word, too.
        data = np.append(data, np.uint8(32))
        for batch in batches:
            head, middle, last, a = (c.to_numpy() for c in batch.columns)
            numbers = np.stack([head >> 32, head & 0xFFFFFFFF, middle >> 32, middle & 0xFFFFFFFF, last])
            total = np.append(0, np.cumsum(a))
            differs = numbers[:, 1:] != numbers[:, :-1]
            for size in range(2, LONGEST + 1):
                first = np.flatnonzero(np.append(True, differs[:size].any(axis=0))[:len(a)])
                count = np.diff(total[np.append(first, len(a))])
                # The first and the last phrase may go on in other batches.
                kept = count >= least
                kept[:1] = kept[-1:] = True
                kept &= numbers[size - 1, first] > 0
                word = (numbers[:size, first[kept]] - 1).T
                phrase = join_words(data, at[word.ravel()], at[word.ravel() + 1], np.arange(0, word.size + 1, size))
                columns = [langs.take(pa.array(word[:, 0])).cast(pa.string()), phrase, pa.array(np.full(len(word), size, np.int32)), pa.array(count[kept])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n_words", "a"])

    longer = texts.mapInArrow(emit, "head long, middle long, last long, a long").repartition("head").sortWithinPartitions("head", "middle", "last") \
        .mapInArrow(add_up, "lang string, phrase string, n_words int, a long").groupBy("lang", "phrase", "n_words").agg(F.sum("a").alias("a"))
    return longer.where(F.col("a") >= least).union(single.select("lang", "phrase", (F.col("phrase") != "").cast("int"), "a"))


def collocations(df: DataFrame, least: int = 100, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts suggest.

    ``a`` is a phrase's number of occurrences, at least ``least``. Cut in two after
    some word, its parts occur ``l`` and ``r`` times among the language's ``n``
    words; ``score`` is the least of 1000 * a * n / (l * r) over all cuts, rounded
    down. A phrase that occurs only within one longer phrase is left out. Ties go to
    the more frequent phrase, then to the first in byte order. Rows without a
    language count as ``und``, those without a text count nothing, and repeated
    rows count each time. ``rank`` starts from 1.
    """
    counts = materialize(phrase_counts(df, least, lang, text), "phrase-counts")
    m = F.col("n_words")
    substring = lambda first, size: F.expr(f"substring_index(phrase, ' ', {'' if first else '-'}({size}))")
    inside = counts.where(m > 2).select("lang", "a", F.explode(F.array(substring(True, "n_words - 1"), substring(False, "n_words - 1"))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    found = counts.where(m > 1).join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    cuts = found.select("lang", "phrase", "n_words", "a", F.explode(F.sequence(F.lit(1), m - 1)).alias("k")) \
        .withColumns({"first": substring(True, "k"), "rest": substring(False, "n_words - k")})
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    scored = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]) \
        .join(counts.where(m == 0).select("lang", F.col("a").alias("n")), "lang")
    exact = lambda c: f"cast({c} as decimal(38, 0))"
    scored = scored.withColumn("score", F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language first, so that no task sorts all of its phrases.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
