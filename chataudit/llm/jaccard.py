"""Near-duplicate groups: texts joined by the Jaccard similarity of their word n-grams.

Texts with the same set of n-grams form one class; classes are compared.

1. Classes that can be similar meet in tiles. A tile holds the classes of two
   neighbouring size bands that share an n-gram among their FEW smallest hashes.
   Two sets with similarity s miss each other with probability (1 - s) ** FEW at
   most: 2e-10 at 0.75. Tiles of over TILE classes are split, and each pair of
   the parts meets, so no task grows with a frequent n-gram.
2. In a tile, hashed bitmaps bound the overlap of two classes from above: every
   bit that only one of them has stands for an n-gram that the other lacks.
   Classes connected by pairs that may reach the threshold stay together.
3. Within these small families, sorted n-gram arrays are intersected exactly.

Tasks return one link for each class that joins a group, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.llm.components import components
from chataudit.llm.text import LOWER, complete_groups, materialize, mixed, ranges, run_hashes, span_hashes, utf8, with_text_columns, words

FEW = 16
TILE = 2048

#: Bits of a bitmap for each n-gram, at least.
SPARSE = 4

#: Texts to compare exactly whose keys are sent to every executor; beyond, the keys are shuffled.
BROADCAST_KEYS = 1_000_000


def ngram_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of n words (of all words, if there are fewer)."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, before = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    runs = run_hashes(hashes, n)
    sets = []
    for lo, hi in zip(before[:-1].tolist(), before[1:].tolist()):
        found = runs[lo:hi - n + 1] if hi - lo >= n else run_hashes(hashes[lo:hi], hi - lo) if hi > lo else runs[:0]
        found = np.sort(found)
        sets.append(found[np.append(True, found[1:] != found[:-1])] if len(found) else found)
    return sets


def bitmap_size(ngrams: int) -> int:
    """A power of two, at least 64 and SPARSE times the number of n-grams: few of them share a bit."""
    return max(64, SPARSE << (ngrams - 1).bit_length())


def bitmap(hashes: np.ndarray, size: "int | None" = None) -> bytes:
    """One bit for each residue of the hashes modulo ``size``."""
    size = size or bitmap_size(len(hashes))
    bits = np.zeros(size, bool)
    bits[hashes & np.uint64(size - 1)] = True
    return np.packbits(bits).tobytes()


def connected(count: int, sizes: np.ndarray, compare: Callable[[int, np.ndarray], np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """One link from each member to the first of its component.

    ``compare(i, others)`` gives (an upper bound of) the overlap of i and each
    of the others. Members that are connected already aren't compared again.
    """
    left, links = np.arange(count), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            i = queue.pop()
            near = np.flatnonzero(np.minimum(sizes[left], sizes[i]) >= threshold * np.maximum(sizes[left], sizes[i]) - 1e-9)
            if not len(near):
                continue
            overlap = compare(i, left[near])
            near = near[overlap >= threshold * (sizes[left[near]] + sizes[i] - overlap) - 1e-9]
            queue += left[near].tolist()
            links += [(root, j) for j in left[near].tolist()]
            left = np.delete(left, near)
    return links


def in_tiles(df: DataFrame, key: str, group: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of ``df`` that share ``key``; ``members`` tells how many do."""
    parts = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    tiled = df.withColumns({"_parts": parts, "_own": own}).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    tiled = tiled.withColumn("tile", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_parts", "_own", "_other", "members", key)

    def run(batches):
        for table, begin in complete_groups(batches, "tile"):
            node = table["node"].to_numpy()
            links = {(node[lo + a], node[lo + b]) for lo, hi in zip(begin[:-1], begin[1:]) if hi - lo > 1
                     for a, b in group(table.slice(lo, hi - lo)) if node[lo + a] != node[lo + b]}
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long")


def most_common(maps: np.ndarray, sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Upper bounds of the overlap of a set and others, from bitmaps of one size."""
    only = lambda a, b: np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64)

    def bound(i, others):
        there = maps[others]
        return np.minimum(sizes[i] - only(maps[i], there), sizes[others] - only(there, maps[i]))

    return bound


def by_bitmaps(threshold: float) -> Callable[[pa.Table], list[tuple[int, int]]]:
    def group(table: pa.Table) -> list[tuple[int, int]]:
        maps = [np.frombuffer(x, np.uint8) for x in table["bits"].to_pylist()]
        least = min(map(len, maps))
        maps = np.stack([np.bitwise_or.reduce(x.reshape(-1, least), axis=0) for x in maps]).view(np.uint64)
        sizes = table["size"].to_numpy()
        return connected(len(maps), sizes, most_common(maps, sizes), threshold)

    return group


def by_ngrams(threshold: float) -> Callable[[pa.Table], list[tuple[int, int]]]:
    def group(table: pa.Table) -> list[tuple[int, int]]:
        sets = [np.frombuffer(x, np.uint64) for x in table["ngrams"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        every, begin = np.concatenate(sets), np.cumsum(sizes) - sizes
        # Most pairs of a large family are only connected through others: their bitmaps tell them apart.
        common = bitmap_size(int(np.median(sizes)))
        bound = most_common(np.stack([np.frombuffer(bitmap(x, common), np.uint64) for x in sets]), sizes)

        def overlap(i, others):
            result = bound(i, others)
            may = result >= threshold * (sizes[others] + sizes[i] - result) - 1e-9
            result[~may] = 0
            if may.any():
                others = others[may]
                found = every[ranges(begin[others], sizes[others])]
                at = np.minimum(np.searchsorted(sets[i], found), sizes[i] - 1)
                result[may] = np.add.reduceat((sets[i][at] == found).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            return result

        return connected(len(sets), sizes, overlap, threshold)

    return group


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.75) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for each row of ``df``.

    Two texts are linked if their sets of n-grams of words (A-Z in lower case)
    have at least the similarity ``threshold``. ``component_id`` is the smallest
    key that can be reached by links. Null and empty texts have no n-grams and
    link with nothing: their component is their own key. Repeated rows are copies
    of each other; a row without a key joins a group but never names it.
    """
    def sketches():
        def make(column: pa.Array) -> list[pa.Array]:
            sets = ngram_sets(column, n)
            total = np.array([int(mixed(x).sum(dtype=np.uint64)) for x in sets], np.uint64)
            return [pa.array([len(x) for x in sets], pa.int64()), pa.array(total.view(np.int64)),
                    pa.array([x[:FEW].view(np.int64) for x in sets], pa.list_(pa.int64())), pa.array(map(bitmap, sets), pa.binary())]
        return make

    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_row"))
    sketched = materialize(with_text_columns(rows, "_text", "size long, node long, few array<long>, bits binary", sketches,
                                             keep=["_key", "_row"]), "sketches")
    classes = materialize(sketched.where("size > 0").groupBy("node").agg(
        F.min("_row").alias("_row"), F.first("size").alias("size"), F.first("few").alias("few"), F.first("bits").alias("bits")), "classes")

    band = F.floor(F.log("size") / -math.log(threshold)).cast("int")
    tiles = classes.select("node", F.explode("few").alias("_few"), band.alias("_band")).select(
        "node", F.explode(F.array(F.xxhash64("_few", "_band"), F.xxhash64("_few", F.col("_band") + 1))).alias("place"))
    shared = tiles.groupBy("place").agg(F.count("*").alias("members")).where("members > 1")
    candidates = tiles.join(shared, "place").join(classes.select("node", "size", "bits"), "node")
    families = components(in_tiles(candidates, "place", by_bitmaps(threshold)))

    members = materialize(families.join(families.groupBy("component").agg(F.count("*").alias("members")), "component")
                          .join(classes.select("node", "_row"), "node"), "families")
    wanted = members if members.count() > BROADCAST_KEYS else F.broadcast(members)
    texts = rows.join(wanted, "_row").select("_text", "node", "component", "members")
    sets = with_text_columns(texts, "_text", "ngrams binary", lambda: lambda column: [
        pa.array([x.tobytes() for x in ngram_sets(column, n)], pa.binary())], keep=["node", "component", "members"])
    groups = components(in_tiles(sets.dropDuplicates(["node"]), "component", by_ngrams(threshold)))

    labelled = sketched.select("_key", "size", "node").join(groups, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    names = labelled.where("size > 0").groupBy("_group").agg(F.min("_key").alias("_first"))
    return labelled.join(names, "_group", "left").select(
        F.col("_key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("_first")).otherwise(F.col("_key")).alias("component_id"))
