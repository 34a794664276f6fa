"""BPE encoding and decoding with a word-end vocabulary, by batched merge rounds.

A text is cut into words as the tokenizer file says (composed, lower case,
letters / single digits / other signs apart, white space dropped). The symbols
of many distinct words lie in one flat array. In each round every word merges
its lowest-ranked pair; ranks come from a binary search over the sorted keys
of all mergeable pairs. A word that has no such pair left is done.

Encoding works on whole texts, row by row, without a shuffle. A null text is
encoded like an empty one: no ids.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chataudit.llm.text import ranges, with_text_columns

WORD_END = "</w>"

#: Characters with the Unicode property White_Space; str.split() also splits at U+001C to U+001F.
BLANKS = "\t-\r \x85\xa0  -     　"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{BLANKS}\p{{L}}\p{{N}}]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
PIECES = regex.compile(f"[^{BLANKS}]+")

#: Distinct pieces of text whose ids a task remembers at a time.
REMEMBERED = 1_000_000

NONE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Vocabulary and merges of a BPE tokenizer file whose words end in ``</w>``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        ids = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.int32)
        self.final = np.array([ids[c + WORD_END] for c in characters], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        left, right, made = (np.array([ids[f(m)] for m in merges], np.int64)
                             for f in (lambda m: m[0], lambda m: m[1], lambda m: m[0] + m[1]))
        order = np.argsort(left * len(self.tokens) + right)
        self.keys = (left * len(self.tokens) + right)[order]
        self.ranks, self.made = order.astype(np.int32), made.astype(np.int32)
        # A pair whose product an earlier pair also makes may open a lower-ranked pair: one merge at a time.
        _, earliest = np.unique(made, return_index=True)
        self.careful = ~np.isin(np.arange(len(made)), earliest)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        coded = [w.encode() for w in words]
        size = np.array([len(w) for w in coded], np.int64)
        data = np.frombuffer(b"".join(coded), np.uint8)
        symbols = self.inner[data]
        symbols[np.cumsum(size) - 1] = self.final[data[np.cumsum(size) - 1]]
        word = np.repeat(np.arange(len(words)), size)
        done = []
        while len(symbols):
            same = np.append(word[1:] == word[:-1], False)
            key = symbols.astype(np.int64) * len(self.tokens)
            key[:-1] += symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(same & (self.keys[at] == key), self.ranks[at], NONE)
            first = np.flatnonzero(np.append(True, ~same[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            ended = lowest == NONE
            if ended.any():
                done.append((word[ended], symbols[ended]))
            merge = np.flatnonzero((rank == lowest) & ~ended)
            # Of pairs that overlap (as in "aaa"), every second one from the left.
            begins = np.append(True, np.diff(merge) != 1)[:len(merge)]
            run = np.maximum.accumulate(np.where(begins, merge, 0))
            merge = merge[(merge - run) % 2 == 0]
            again = np.append(False, word[merge[1:]] == word[merge[:-1]])[:len(merge)]
            merge = merge[~(again & self.careful[rank[merge]])]
            symbols[merge] = self.made[rank[merge]]
            left = ~ended
            left[merge + 1] = False
            word, symbols = word[left], symbols[left]
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def decode(self, ids) -> str:
        """The tokens joined by one blank, as the tokenizer's own decoder returns them."""
        return " ".join([self.tokens[i] for i in ids])


class Encoder:
    """Encodes slices of a text column; remembers the ids of pieces met before."""

    def __init__(self, model: WordBpe):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids, self.begin, self.count = (np.zeros(0, t) for t in (np.int32, np.int64, np.int64))
        self.decoded: list[str] = []

    def pieces(self, text: str) -> list[str]:
        """The text cut at white space and around special tokens."""
        if "<|" in text:
            for token in self.model.special:
                text = text.replace(token, f" {token} ")
        return PIECES.findall(text) if SEPARATORS.search(text) else text.split()

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that weren't met before."""
        number = defaultdict()
        number.default_factory = number.__len__
        special, parts, sizes = self.model.special, [], []
        for piece in pieces:
            if piece in special:
                parts.append(-special[piece])
                sizes.append(1)
                continue
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            found = [piece] if piece.isalpha() else WORDS.findall(piece)
            parts += [number[w] for w in found]
            sizes.append(len(found))
        if not parts:
            return
        parts = np.array(parts, np.int64)
        ids, count = self.model.encode_words(list(number)) if number else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        # Special tokens stand behind the words, one id each.
        own = np.unique(parts[parts < 0])
        begin = np.append(np.cumsum(count) - count, len(ids) + np.arange(len(own)))
        ids, count = np.append(ids, -own).astype(np.int32), np.append(count, np.ones(len(own), np.int64))
        parts = np.where(parts < 0, len(number) + np.searchsorted(own, parts), parts)
        new = ids[ranges(begin[parts], count[parts])]
        total = np.append(0, np.cumsum(count[parts]))
        ends = total[np.cumsum(sizes)]
        starts = np.append(0, ends[:-1])
        self.begin = np.append(self.begin, starts + len(self.ids))
        self.count = np.append(self.count, ends - starts)
        self.ids = np.append(self.ids, new)
        tokens = [self.model.tokens[i] for i in new.tolist()]
        self.decoded += [" ".join(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        if len(self.number) > REMEMBERED:
            self.forget()
        known, rows = len(self.number), []
        for text in column.to_pylist():
            rows.append([self.number[p] for p in self.pieces(text or "")])
        if len(self.number) > known:
            self.learn(list(self.number)[known:])
        flat = np.fromiter((i for row in rows for i in row), np.int64, sum(map(len, rows)))
        total = np.append(0, np.cumsum(self.count[flat]))
        ids = self.ids[ranges(self.begin[flat], self.count[flat])] if len(flat) else self.ids[:0]
        ends = 4 * total[np.append(0, np.cumsum([len(row) for row in rows]))]
        packed = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
        text = [" ".join([self.decoded[i] for i in row]) for row in rows]
        return [packed.cast(pa.binary()), pa.array(text, pa.string())]


def encode(df: DataFrame, tokenizer: str, text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """``df`` with ``token_ids`` (ids as little-endian unsigned 32-bit integers) and ``decoded``.

    ``tokenizer`` is the path of the tokenizer file, read on the driver; its
    vocabulary has a fixed size and is broadcast. Null and empty texts have no
    ids and decode to ''. Repeated rows stay. Columns of ``df`` that are called
    like the added ones are replaced.
    """
    model = df.sparkSession.sparkContext.broadcast(WordBpe(tokenizer))
    return with_text_columns(df, text, "token_ids binary, decoded string", lambda: Encoder(model.value), keep)
