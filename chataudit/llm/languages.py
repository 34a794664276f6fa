"""The language of texts, told by the languages that know their short letter runs.

A Bloom filter for each language holds the letter runs that are usual in it. The
filters share their hash functions and lie side by side, one bit of each cell for
each language, so that one lookup returns all languages that have a run. A text
goes to the language with most of its runs, after subtracting the hits that a
filter as full as that language's gives by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.llm.text import SIGNS, mixed, slices, utf8, with_text_columns

#: Bytes of a letter run, with the blanks between words.
RUN = 5

#: Texts of each language that the filters are learnt from.
SAMPLE = 2_000

#: A run belongs to a language that has it in this many texts of the sample (fewer if that is small) ...
LEAST_TEXTS = 3

#: ... and in at least this part of the share of texts that the language where it is most usual has.
LEAST_SHARE = 0.2

#: Cells of the filters for each run, and how many of them a run marks.
CELLS, MARKS = 16, 2


@dataclass(frozen=True)
class Filters:
    """Languages, the most frequent first, and for each cell a row of bits, one for each language."""

    languages: "list[str]"
    cells: np.ndarray

    def chance(self) -> np.ndarray:
        """For each language, the part of unknown runs that its filter takes for known ones."""
        if not self.languages:
            return np.zeros(0)
        full = [np.count_nonzero(self.cells[:, i // 8] >> np.uint8(7 - i % 8) & 1) for i in range(len(self.languages))]
        return (np.array(full) / len(self.cells)) ** MARKS

    def counts(self, runs: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How many runs of each text each language has."""
        places = marks(runs, len(self.cells))
        known = self.cells[places[0]]
        for place in places[1:]:
            known &= self.cells[place]
        counts = np.zeros((len(before) - 1, len(self.languages)), np.int64)
        some = np.flatnonzero(np.diff(before))
        for i in range(len(self.languages) if len(some) else 0):
            bits = known[:, i // 8] >> np.uint8(7 - i % 8) & 1
            counts[some, i] = np.add.reduceat(bits, before[some], dtype=np.int64)
        return counts


def marks(runs: np.ndarray, cells: int) -> "list[np.ndarray]":
    """The cells that stand for each run."""
    spread = mixed(runs)
    return [(spread >> np.uint64(64 // MARKS * k) & np.uint64(cells - 1)).astype(np.int64) for k in range(MARKS)]


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of RUN bytes of each text as numbers, and how many precede each text (with the total appended).

    Texts are taken in lower case, with one blank for whatever stands between words.
    """
    lower = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = utf8(pc.binary_join_element_wise(space, lower, space, nothing))
    blank = SIGNS[data] | (data >= 48) & (data <= 57)
    kept = ~blank
    kept[1:] |= blank[1:] & ~blank[:-1]
    kept[offsets[:-1]] = True
    data = np.where(blank, 32, data)[kept]
    offsets = np.append(0, np.cumsum(kept))[offsets]
    n = max(0, len(data) - RUN + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(RUN):
        runs = runs << np.uint64(8) | data[k:n + k].astype(np.uint64)
    # Runs that reach into the next text don't count.
    inside = np.ones(n + 1, bool)
    for k in range(1, RUN):
        at = offsets[1:] - k
        inside[at[(at >= 0) & (at < n)]] = False
    return runs[inside[:n]], np.append(0, np.cumsum(inside[:n]))[np.minimum(offsets, n)]


def train(df: DataFrame, lang: str = "lang", text: str = "text", sample: int = SAMPLE) -> Filters:
    """Filters learnt from about ``sample`` different texts of each language, chosen by their hash.

    Rows without a text or language teach nothing. The languages themselves must
    be few enough to be listed on the driver.
    """
    labelled = df.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).dropna() \
        .withColumn("hash", F.xxhash64("text"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).orderBy(F.desc("texts"), "lang").collect()
    languages = [r["lang"] for r in sizes]
    if not languages:
        return Filters([], np.zeros((1, 1), np.uint8))
    chosen = F.lit(False)
    for number, r in enumerate(sizes):
        share = int(min(1.0, sample / max(1, r["texts"])) * (1 << 30))
        chosen = F.when((F.col("lang") == r["lang"]) & (F.pmod("hash", F.lit(1 << 30)) < share), F.lit(number)).otherwise(
            chosen if number else F.lit(None).cast("int"))
    sampled = labelled.withColumn("number", chosen).where("number is not null").select("number", "hash", "text") \
        .dropDuplicates(["number", "hash"])

    def runs_of(batches):
        for batch in slices(batches, "text"):
            runs, before = letter_runs(batch.column(2))
            text = np.repeat(np.arange(batch.num_rows), np.diff(before))
            number = batch.column(0).to_numpy()[text]
            order = np.lexsort([text, number, runs])
            runs, number, text = runs[order], number[order], text[order]
            other = np.append(True, (runs[1:] != runs[:-1]) | (number[1:] != number[:-1]))[:len(runs)]
            once = other | np.append(True, text[1:] != text[:-1])[:len(runs)]
            count = np.add.reduceat(once, np.flatnonzero(other), dtype=np.int64) if len(runs) else runs.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (runs[other].view(np.int64), number[other], count)], ["run", "number", "texts"])

    in_texts = sampled.mapInArrow(runs_of, "run long, number int, texts long").groupBy("run").agg(
        *[F.sum(F.when(F.col("number") == i, F.col("texts")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))])
    texts = {r["number"]: r["count"] for r in sampled.groupBy("number").count().collect()}
    share = [F.col(f"n{i}") / max(1, texts.get(i, 0)) for i in range(len(languages))]
    least = (F.greatest(*share) if len(share) > 1 else share[0]) * LEAST_SHARE
    known = [(F.col(f"n{i}") >= min(LEAST_TEXTS, 1 + texts.get(i, 0) // 50)) & (share[i] >= least) for i in range(len(languages))]
    # At most as many rows as a bounded sample has different runs.
    usual = in_texts.select("run", F.array(*known).alias("known")).where(F.exists("known", lambda x: x)).toArrow()
    runs = usual["run"].to_numpy().view(np.uint64)
    bits = np.packbits(np.array(usual["known"].combine_chunks().flatten()).reshape(-1, len(languages)), axis=1)
    cells = np.zeros((1 << max(4, int(CELLS * len(runs)).bit_length()), -(-len(languages) // 8)), np.uint8)
    for place in marks(runs, len(cells)):
        np.bitwise_or.at(cells, place, bits)
    return Filters(languages, cells)


def identify(df: DataFrame, filters: Filters, text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``.

    ``score`` is the part of all languages' hits in a text that fall to the chosen
    one, after correction. Texts that are null or have no letter are ``und`` with
    score 0, as is every text if nothing was learnt. A text with letters but no
    known run goes to the most frequent language with score 0; so do ties among
    several languages to the more frequent one. Repeated rows give equal results.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def start():
        filters = shared.value
        chance = filters.chance()

        def make(column: pa.Array) -> list[pa.Array]:
            has_letter = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False)
            if not filters.languages:
                return [pa.array(["und"] * len(column)), pa.array(np.zeros(len(column)))]
            runs, before = letter_runs(column)
            hits = filters.counts(runs, before) - np.diff(before)[:, None] * chance
            hits = np.maximum(hits / (1 - np.minimum(chance, 0.999)), 0)
            best = hits.argmax(axis=1)
            score = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
            names = pa.array(filters.languages).take(pa.array(best))
            return [pc.if_else(has_letter, names, "und"), pc.if_else(has_letter, pa.array(score), 0.0)]
        return make

    return with_text_columns(df, text, "lang_pred string, score double", start, keep)
