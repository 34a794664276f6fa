"""Passages that may repeat across a corpus, gathered so that all their copies meet.

A window is a run of WIDTH consecutive units (words or bytes) of one text. Each
window is filed under an anchor: of the short runs in it, the one with the
smallest hash. Equal windows have equal anchors, so only windows under an anchor
that occurs twice or more can repeat. A passage is a row of neighbouring windows
under one anchor.

Copies of a passage are merged in each task, with their number and smallest key,
before they travel. Passages at the edges of a shared text differ with what is
around it, yet have the same anchor. Anchors with more of them than a task should
index are frequent: their passages are spread over many tasks, and their windows
meet by hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.llm.text import (
    complete_groups, materialize, ranges, repeated, run_hashes, slices, span_hashes, unused_names, with_text_columns)

#: Low bits that hold a place while anchors are searched; the other bits hold a hash.
PLACE = np.uint64((1 << 24) - 1)

#: Stands for the key of a row without one: larger than any other.
NO_KEY = (1 << 63) - 1


class Passages:
    """The passages of some texts: where the windows of each begin, and their anchors."""

    def __init__(self, runs: np.ndarray, begin: np.ndarray, width: int, k: int):
        """``runs``: the hash of each run of k units; ``begin``: where each text begins (end appended)."""
        count = np.maximum(np.diff(begin) - width + 1, 0)
        self.anchor = self.first = self.windows = self.row = np.zeros(0, np.int64)
        if not count.any():
            return
        least = np.empty(len(runs), np.uint64)
        # Longer inputs are searched in overlapping parts, since a place has few bits.
        step = int(PLACE) - width
        for lo in range(0, len(runs), step):
            part = runs[lo:lo + step + width]
            part = (part & ~PLACE) | np.arange(len(part), dtype=np.uint64)
            span, want = 1, width - k + 1
            while 2 * span <= want:
                part[:-span] = np.minimum(part[:-span], part[span:])
                span *= 2
            if span < want:
                part[:span - want] = np.minimum(part[:span - want], part[want - span:])
            least[lo:lo + step] = (part[:step] & PLACE) + np.uint64(lo)
        start = ranges(begin[:-1], count)
        at = least[start].astype(np.int64)
        row = np.repeat(np.arange(len(count)), count)
        new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (row[1:] != row[:-1])))
        self.row, self.first = row[new], start[new] - begin[row[new]]
        self.windows = np.diff(np.append(new, len(start)))
        self.anchor = runs[at[new]].view(np.int64)


@dataclass
class Units:
    """The units of a slice of texts: words or bytes."""

    data: np.ndarray    # the bytes of all texts
    runs: np.ndarray    # the hash of each run of k units
    begin: np.ndarray   # where each text begins among the units (end appended)
    starts: np.ndarray  # where each unit begins among the bytes
    ends: np.ndarray


def repeated_passages(df: DataFrame, split: Callable[[pa.Array], Units], width: int, k: int) -> DataFrame:
    """The passages of ``df`` (``row``, ``key``, ``text``) under anchors that occur twice or more.

    One row for each: ``row``, ``key``, ``first`` (number of its first window),
    ``anchor``, ``passage`` (hash of its bytes), and for one copy in each slice of
    a task also ``body`` (the bytes), ``copies`` and ``least`` (smallest key).
    """
    def file(batches):
        for part in slices(batches, "text"):
            units = split(part["text"])
            found = Passages(units.runs, units.begin, width, k)
            # Two copies tell all others that the anchor repeats; from the third on, they needn't meet.
            order = np.argsort(found.anchor, kind="stable")
            third = np.zeros(len(order), bool)
            third[order[2:]] = found.anchor[order[2:]] == found.anchor[order[:-2]]
            yield pa.RecordBatch.from_arrays([pa.array(found.anchor, mask=third), part["row"].take(pa.array(found.row)),
                                              pa.array(found.first.astype(np.int32))], ["anchor", "row", "first"])

    def shared(batches):
        for table in repeated(batches, "anchor"):
            yield from table.select(["row", "first"]).to_batches()

    filed = df.select("row", "text").mapInArrow(file, "anchor long, row long, first int")
    places = (filed.repartition(F.coalesce("anchor", F.xxhash64("row", "first"))).sortWithinPartitions("anchor")
              .mapInArrow(shared, "row long, first int").groupBy("row").agg(F.collect_set("first").alias("firsts")))

    def cut(batches):
        for part in slices(batches, "text"):
            units, firsts = split(part["text"]), part["firsts"]
            found = Passages(units.runs, units.begin, width, k)
            wanted = firsts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(len(firsts)), firsts.value_lengths().to_numpy(zero_copy_only=False))
            keep = np.flatnonzero(np.isin(found.row << 32 | found.first, owner << 32 | wanted))
            row, first = found.row[keep], found.first[keep]
            lo = units.starts[units.begin[row] + first]
            hi = units.ends[units.begin[row] + first + found.windows[keep] + width - 2]
            passage, one, which = np.unique(span_hashes(units.data, lo, hi), return_index=True, return_inverse=True)
            key = part["key"].to_numpy(zero_copy_only=False)[row]
            least = np.full(len(passage), NO_KEY)
            np.minimum.at(least, which, key)
            body, copies, lowest = np.full(len(row), None, object), np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
            body[one] = [units.data[a:b].tobytes() for a, b in zip(lo[one].tolist(), hi[one].tolist())]
            copies[one], lowest[one] = np.bincount(which, minlength=len(passage)), least
            yield pa.RecordBatch.from_arrays(
                [part["row"].take(pa.array(row)), pa.array(key), pa.array(first.astype(np.int32)), pa.array(found.anchor[keep]),
                 pa.array(passage[which].view(np.int64)), pa.array(body, pa.binary()), pa.array(copies), pa.array(lowest)],
                ["row", "key", "first", "anchor", "passage", "body", "copies", "least"])

    return df.join(places, "row").select("row", "key", "text", "firsts").mapInArrow(
        cut, "row long, key long, first int, anchor long, passage long, body binary, copies long, least long")


def distinct_passages(tables: "list[pa.Table]") -> pa.Table:
    """One row for each ``passage``, with the sum of its ``copies`` and its ``least`` key."""
    table = pa.concat_tables(tables)
    passage, one, which = np.unique(table["passage"].to_numpy(), return_index=True, return_inverse=True)
    least = np.full(len(passage), NO_KEY)
    np.minimum.at(least, which, table["least"].to_numpy())
    copies = np.bincount(which, table["copies"].to_numpy(), len(passage)).astype(np.int64)
    return pa.table({"passage": passage, "body": table["body"].take(pa.array(one)).combine_chunks(), "copies": copies, "least": least})


def frequent_runs(bodies: DataFrame, split: Callable[[pa.Array], Units], width: int, k: int, parts: int, first_stays: bool) -> DataFrame:
    """The runs of repeated windows in ``bodies``, however many passages share an anchor.

    The passages are dealt over ``parts`` at random. Each part sends every distinct
    window once, with its number and smallest key, and gets back those that repeat.
    """
    dealt = bodies.withColumn("part", F.pmod(F.xxhash64("row", "first"), F.lit(parts)).cast("int")).select("part", "passage", "body", "copies", "least")

    def windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each window, and how many windows each passage has."""
        units = split(table["body"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
        count = np.diff(units.begin) - width + 1
        return run_hashes(units.runs, width - k + 1, k)[ranges(units.begin[:-1], count)].view(np.int64), count

    def send(table: pa.Table) -> pa.Table:
        found, count = windows(table)
        window, which = np.unique(found, return_inverse=True)
        least = np.full(len(window), NO_KEY)
        np.minimum.at(least, which, np.repeat(table["least"].to_numpy(), count))
        copies = np.bincount(which, np.repeat(table["copies"].to_numpy(), count)).astype(np.int64)
        return pa.table({"part": pa.array(np.full(len(window), table["part"][0].as_py(), np.int32)), "window": window, "copies": copies, "least": least})

    def meet(batches):
        for table, begin in complete_groups(batches, "window"):
            repeats = np.add.reduceat(table["copies"].to_numpy(), begin[:-1]) > 1
            least = np.minimum.reduceat(table["least"].to_numpy(), begin[:-1])
            size = np.diff(begin)
            both = table.select(["part", "window"]).append_column("bound", pa.array(np.repeat(least, size)))
            yield from both.filter(pa.array(np.repeat(repeats, size))).to_batches()

    def mark(table: pa.Table, known: pa.Table) -> pa.Table:
        found, count = windows(table)
        order = np.argsort(known["window"].to_numpy())
        window, bound = known["window"].to_numpy()[order], known["bound"].to_numpy()[order]
        at = np.minimum(np.searchsorted(window, found), max(0, len(window) - 1))
        repeats = window[at] == found if len(window) else np.zeros(len(found), bool)
        bound = np.where(repeats, bound[at] if first_stays and len(window) else -1 << 63, 0)
        number, place = np.repeat(np.arange(len(count)), count), ranges(np.zeros(len(count), np.int64), count)
        edge = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (repeats[1:] != repeats[:-1]) | (bound[1:] != bound[:-1]), [True]]))
        first, last = edge[:-1][repeats[edge[:-1]]], edge[1:][repeats[edge[:-1]]] - 1
        return pa.table({"passage": table["passage"].to_numpy()[number[first]], "from": place[first].astype(np.int32),
                         "to": place[last].astype(np.int32), "bound": bound[first]})

    sent = dealt.groupBy("part").applyInArrow(send, "part int, window long, copies long, least long")
    known = sent.repartition("window").sortWithinPartitions("window").mapInArrow(meet, "part int, window long, bound long")
    return (dealt.groupBy("part").cogroup(known.groupBy("part"))
            .applyInArrow(mark, "passage long, from int, to int, bound long").distinct())


def cuts(df: DataFrame, split: Callable[[pa.Array], Units], width: int, k: int, shard: int,
         index: Callable[[pa.Table], tuple[np.ndarray, ...]], first_stays: bool) -> DataFrame:
    """For each ``row`` with repeats, ``starts`` and ``ends`` of the units to remove.

    ``index`` takes the distinct passages of a shard (``passage``, ``body``,
    ``copies``, ``least``), of about ``shard`` bytes. It returns runs of windows that
    repeat: the number of the passage in the table, the run's first and last window,
    and the key up to which (itself included) texts keep them. ``first_stays`` tells
    whether the text with the smallest key keeps a window, or none does.
    """
    found = materialize(repeated_passages(df, split, width, k), "passages")
    bodies = found.where("body IS NOT NULL").select("row", "first", "anchor", "passage", "body", "copies", "least")
    size = bodies.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    shards = max(1, math.ceil(size / shard))
    # A group of anchors has a sixteenth of a shard on average; one with far more holds a frequent anchor.
    bodies = bodies.withColumn("group", F.pmod("anchor", F.lit(16 * shards)))
    frequent = materialize(bodies.groupBy("group").agg(F.sum(F.octet_length("body")).alias("size")).where(F.col("size") > shard / 2), "frequent")
    frequent_size = frequent.agg(F.sum("size")).first()[0] or 0
    others = bodies.join(F.broadcast(frequent), "group", "left_anti") if frequent_size else bodies

    def decide(batches):
        tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
        if tables:
            table = distinct_passages(tables)
            number, first, last, bound = index(table)
            yield pa.RecordBatch.from_arrays([pa.array(table["passage"].to_numpy()[number]), *(
                pa.array(x, t) for x, t in ((first, pa.int32()), (last, pa.int32()), (bound, pa.int64())))], ["passage", "from", "to", "bound"])

    runs = (others.select("anchor", "passage", "body", "copies", "least").repartition(shards, "anchor").drop("anchor")
            .mapInArrow(decide, "passage long, from int, to int, bound long"))
    if frequent_size:
        runs = runs.unionAll(frequent_runs(bodies.join(F.broadcast(frequent), "group", "left_semi"), split, width, k,
                                           math.ceil(frequent_size / shard), first_stays))
    return (found.select("row", "key", "first", "passage").join(runs, "passage").where("key > bound").groupBy("row")
            .agg(F.collect_set(F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + width).alias("end"))).alias("cuts"))
            .select("row", F.col("cuts.start").alias("starts"), F.col("cuts.end").alias("ends")))


def covered(units: int, begin: np.ndarray, starts: pa.Array, ends: pa.Array) -> np.ndarray:
    """Which of the units of some texts lie between the ``starts`` and ``ends`` of their text."""
    count = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    shift = np.repeat(begin[:-1], count)
    change = np.bincount(starts.flatten().to_numpy() + shift, minlength=units + 1)
    change -= np.bincount(ends.flatten().to_numpy() + shift, minlength=units + 1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(df: DataFrame, key: str, text: str, added: str, start, split, width: int, k: int, shard: int, index,
                    first_stays: bool, keep: "list[str] | None") -> DataFrame:
    """``df`` with the columns ``added``, which ``start()`` makes from each text and what to cut."""
    row = F.xxhash64(key, text)
    found = cuts(df.select(row.alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text")),
                 split, width, k, shard, index, first_stays)
    kept = df.columns if keep is None else keep
    its_row, starts, ends = unused_names(df, "row", "starts", "ends")
    joined = df.withColumn(its_row, row).join(found.select(F.col("row").alias(its_row), F.col("starts").alias(starts), F.col("ends").alias(ends)), its_row, "left")
    return with_text_columns(joined, text, added, start, kept, also=(starts, ends))
