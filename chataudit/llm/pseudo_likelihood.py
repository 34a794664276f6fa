"""Language-model scores of texts: masked pseudo-likelihood of a small window network.

The network predicts each word from the words on both sides of it, as if the word
itself were masked. It predicts one of CLASSES classes; the word's share of its
class, from counts over the whole corpus, completes the probability. The sum of
the logarithms over all words scores a text: texts unlike the corpus score low.

Every distinct word is counted by itself. Tasks hold the counts of the most frequent
words; the rare ones form one class, and their counts are joined to the texts.
The network is trained on every word: in each round, each task masks all places
of its texts in turn, and Spark averages the tasks' weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.llm.text import materialize, slices, span_hashes, unused_names, utf8, with_text_columns, words

#: Words, at most, whose counts every task holds.
FREQUENT = 1 << 18

#: Words that the network tells apart in a context, and classes that it predicts.
CONTEXT, CLASSES = 4096, 64

#: Places of the context, relative to the masked word.
SIDES = (-2, -1, 1, 2)

VECTOR, HIDDEN = 8, 32

#: Words masked one after the other are so many places apart, so that a step sees many texts.
APART = 16

#: Words computed together.
STEP = 1 << 13


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and how many words precede each text."""
    data, offsets = utf8(column)
    starts, ends, before = words(data, offsets)
    return span_hashes(data, starts, ends).view(np.int64), before


def count_words(texts: DataFrame) -> DataFrame:
    """How often each ``word`` (by hash) occurs in the column ``text`` of all rows: ``n``."""
    def count(batches: Iterator[pa.RecordBatch]):
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(word_hashes(part["text"])[0], return_counts=True))], ["word", "n"])

    return materialize(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


class Vocabulary:
    """The context number and class of each word, and the log share of its class.

    ``least`` is the count from which words are frequent. The others share the
    last class; their log share lacks the logarithm of their own count.
    """

    def __init__(self, counts: DataFrame):
        sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
        n, fits = sizes["n"].to_numpy(), np.cumsum(sizes["words"].to_numpy()) <= FREQUENT
        self.least = int(n[fits][-1]) if fits.any() else 1 << 62
        rare = int((n * sizes["words"].to_numpy())[~fits].sum())
        frequent = counts.where(F.col("n") >= self.least).orderBy("word").toArrow()
        # The largest hash ends the list, so that each search finds a place.
        self.words = np.append(frequent["word"].to_numpy(), (1 << 63) - 1)
        counted = frequent["n"].to_numpy().astype(float)
        order = np.argsort(-counted, kind="stable")
        self.context = np.full(len(self.words), -1)
        self.context[order[:CONTEXT // 2]] = np.arange(len(order[:CONTEXT // 2]))
        # Classes of about equal weight: frequent words alone, others with their like.
        mass, classes = np.cumsum(counted[order]) - counted[order] / 2, CLASSES - (rare > 0)
        self.cls = np.full(len(self.words), CLASSES - 1)
        self.cls[order] = np.minimum(mass / max(1, counted.sum()) * classes, classes - 1)
        weight = np.append(counted, max(1, rare))
        self.share = np.log(np.append(counted, 1) / np.bincount(self.cls, weight, CLASSES)[self.cls]).astype(np.float32)

    def numbers(self, word: np.ndarray) -> np.ndarray:
        """The place of each word in the list of frequent words, or the last place."""
        at = np.searchsorted(self.words, word)
        return np.where(self.words[at] == word, at, len(self.words) - 1)

    def contexts(self, word: np.ndarray, number: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The context numbers around each word; beyond a text's ends there is the last number."""
        known = self.context[number]
        known = np.where(known < 0, word % (CONTEXT // 2 - 1) + CONTEXT // 2, known)
        row = np.repeat(np.arange(len(before) - 1), np.diff(before))
        around = np.full((len(word), len(SIDES)), CONTEXT - 1)
        for i, side in enumerate(SIDES):
            a, b = (slice(-side, None), slice(None, side)) if side < 0 else (slice(None, -side), slice(side, None))
            around[a, i] = np.where(row[a] == row[b], known[b], CONTEXT - 1)
        return around


class WindowNetwork:
    """Vectors of the context words, one hidden layer, and a distribution over classes."""

    SHAPES = ((CONTEXT, VECTOR), (len(SIDES) * VECTOR, HIDDEN), (HIDDEN, CLASSES), (1, CLASSES))

    def __init__(self, weights: "np.ndarray | None" = None):
        if weights is None:
            draw = np.random.default_rng(0)
            weights = np.concatenate([draw.normal(0, shape[0] ** -0.5 if i else 0.3, shape).ravel() * (i < 3) for i, shape in enumerate(self.SHAPES)])
        self.weights = weights.astype(np.float32)
        cut = np.cumsum([a * b for a, b in self.SHAPES])[:-1]
        self.vectors, self.inner, self.outer, self.bias = (x.reshape(s) for x, s in zip(np.split(self.weights, cut), self.SHAPES))

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors of each place, its hidden layer, and a column of its classes' scores, of which the best is 0."""
        x = self.vectors.take(around.ravel(), axis=0).reshape(len(around), -1)
        h = x @ self.inner
        np.tanh(h, out=h)
        # Places lie side by side, so that sums over classes run along them.
        z = self.outer.T @ h.T
        z += self.bias.T
        z -= z.max(axis=0)
        return x, h, z

    def log_probability(self, around: np.ndarray, cls: np.ndarray) -> np.ndarray:
        each = [np.zeros(0, np.float32)]
        for i in range(0, len(cls), STEP):
            z, c = self.hidden(around[i:i + STEP])[2], cls[i:i + STEP]
            own = z[c, np.arange(len(c))]
            each.append(own - np.log(np.exp(z, out=z).sum(axis=0)))
        return np.concatenate(each)

    def train(self, around: np.ndarray, cls: np.ndarray, squares: np.ndarray, rate: float = 0.05, batch: int = 256) -> None:
        """Steps down the slope of the loss, scaled by the slopes so far (``squares``).

        A step touches only the vectors of the words around its places.
        """
        n = self.vectors.size
        vector_squares, other_squares, others = squares[:n].reshape(-1, VECTOR), squares[n:], self.weights[n:]
        cell = np.zeros(CONTEXT, np.int64)
        for i in range(0, len(cls), batch):
            a, c = around[i:i + batch], cls[i:i + batch]
            x, h, d = self.hidden(a)
            np.exp(d, out=d)
            d /= d.sum(axis=0) * len(c)
            d[c, np.arange(len(c))] -= 1 / len(c)
            dh = d.T @ self.outer.T
            dh *= 1 - h * h
            # Slopes of the same word's vector are added up in its cells.
            occurs = np.zeros(CONTEXT, bool)
            occurs[a.ravel()] = True
            used = np.flatnonzero(occurs)
            cell[used] = np.arange(0, len(used) * VECTOR, VECTOR)
            cells = cell.take(a.ravel())[:, None] + np.arange(VECTOR)
            slope = np.bincount(cells.ravel(), (dh @ self.inner.T).ravel()).astype(np.float32).reshape(-1, VECTOR)
            rest = np.concatenate([(x.T @ dh).ravel(), (d @ h).T.ravel(), d.sum(axis=1)])
            seen = vector_squares.take(used, axis=0) + slope * slope
            vector_squares[used] = seen
            self.vectors[used] = self.vectors.take(used, axis=0) - rate * slope / np.sqrt(seen + 1e-8)
            other_squares += rest * rest
            others -= rate * rest / np.sqrt(other_squares + 1e-8)


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> WindowNetwork:
    """Fit a network on the column ``text`` of all rows."""
    context = texts.sparkSession.sparkContext
    shared, network = context.broadcast(vocabulary), WindowNetwork()
    for _ in range(rounds):
        start = context.broadcast(network.weights)

        def step(batches: Iterator[pa.RecordBatch]):
            own, squares, n = WindowNetwork(start.value.copy()), np.zeros(len(start.value), np.float32), 0
            for part in slices(batches, "text"):
                word, before = word_hashes(part["text"])
                number = shared.value.numbers(word)
                masked = np.concatenate([np.arange(i, len(word), APART) for i in range(APART)])
                own.train(shared.value.contexts(word, number, before)[masked], shared.value.cls[number[masked]], squares)
                n += len(masked)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own.weights))), pa.array(own.weights * np.float64(n)),
                                                  pa.array(np.full(len(own.weights), n))], ["i", "weighted", "n"])

        rows = texts.mapInArrow(step, "i long, weighted double, n long").groupBy("i").agg((F.sum("weighted") / F.sum("n")).alias("w")).toArrow()
        weights = network.weights.copy()
        weights[rows["i"].to_numpy()] = rows["w"].to_numpy()
        network = WindowNetwork(weights)
    return network


def score(df: DataFrame, text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """``df`` with ``n_words``, ``log_likelihood`` (summed over all words) and ``per_word`` (its mean).

    Null and empty texts have no words, the sum 0 and no mean. Repeated rows count
    as often as they occur.
    """
    texts = df.select(F.col(text).alias("text"))
    counts = count_words(texts)
    vocabulary = Vocabulary(counts)
    context = df.sparkSession.sparkContext
    shared, network = context.broadcast(vocabulary), context.broadcast(train(texts, vocabulary).weights)

    def start():
        model, known = WindowNetwork(network.value), shared.value

        def make(column: pa.Array) -> list[pa.Array]:
            word, before = word_hashes(column)
            number = known.numbers(word)
            each = model.log_probability(known.contexts(word, number, before), known.cls[number]) + known.share[number]
            total = np.diff(np.append(0, np.cumsum(each, dtype=np.float64))[before])
            rare = number == len(known.words) - 1
            ends = np.append(0, np.cumsum(rare))[before].astype(np.int32)
            return [pa.array(np.diff(before)), pa.array(total), pa.ListArray.from_arrays(pa.array(ends), pa.array(word[rare]))]
        return make

    per_word = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    its_row, rare_words, own_logs = unused_names(df, "row", "rare", "own")
    scored = with_text_columns(df, text, f"n_words long, log_likelihood double, {rare_words} array<long>", start, keep)
    if counts.where(F.col("n") < vocabulary.least).isEmpty():
        return scored.drop(rare_words).withColumn("per_word", per_word)
    scored = materialize(scored.withColumn(its_row, F.monotonically_increasing_id()), "scored")
    own = (scored.select(its_row, F.explode(rare_words).alias("word")).join(counts.where(F.col("n") < vocabulary.least), "word")
           .groupBy(its_row).agg(F.sum(F.log("n")).alias(own_logs)))
    return (scored.join(own, its_row, "left").withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce(own_logs, F.lit(0.0)))
            .drop(its_row, rare_words, own_logs).withColumn("per_word", per_word))
