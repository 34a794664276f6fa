"""Plain versions of the text operators, and rows with odd values, all made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

WORD = re.compile("[^ \t-\r]+")

ALPHABET = " ".join("abcdefghijklmnopqrstuvwxyz")

#: Nulls, empty and long texts, ties, and repeated rows and keys.
ODD = [(1, "a " * 400), (2, "a  a\n" * 50 + " é"), (3, None), (4, ""), (5, ALPHABET), (6, "x " + ALPHABET + " é y"),
       (6, ALPHABET + " z"), (7, " ".join("abcdefghijkl")), (None, ALPHABET), (8, "a b " * 90), (8, "a b " * 90),
       (9, "q" + "b" * 200), (10, "b" * 200), (11, "b" * 199), (12, "c\x00" * 150), (13, "A B c"), (14, "a b C"), (15, " \n ")]


def frame(spark, rows=ODD):
    """The rows with further columns, called like ones that operators use inside."""
    return spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, source string, row int")


def union_find(n):
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    return parent, find


def near_duplicates(rows):
    sets = []
    for _, text in rows:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    parent, find = union_find(len(rows))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                parent[find(i)] = find(j)
    first = {}
    for i, (key, _) in enumerate(rows):
        if key is not None and sets[i]:
            first[find(i)] = min(first.get(find(i), key), key)
    return Counter((key, len(sets[i]), first.get(find(i)) if sets[i] else key) for i, (key, _) in enumerate(rows))


def remove_windows(rows, width=13):
    last = 1 << 63
    split = [(last if key is None else key, WORD.findall(text or "")) for key, text in rows]
    first = {}
    for key, w in split:
        for i in range(len(w) - width + 1):
            first[tuple(w[i:i + width])] = min(key, first.get(tuple(w[i:i + width]), last))
    result = Counter()
    for (original, _), (key, w) in zip(rows, split):
        gone = {i + j for i in range(len(w) - width + 1) if first[tuple(w[i:i + width])] < key for j in range(width)}
        result[original, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)] += 1
    return result


def remove_substrings(rows, width=200):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    result = Counter()
    for (key, _), t in zip(rows, texts):
        gone = {i + j for i in range(len(t) - width + 1) if seen[t[i:i + width]] > 1 for j in range(width)}
        kept = bytes(b for i, b in enumerate(t) if i not in gone)
        result[key, kept, len(t), len(gone), sum(i - 1 not in gone for i in gone)] += 1
    return result


def counters(text):
    w = WORD.findall(text or "")
    windows = list(zip(w, w[1:], w[2:]))
    seen = Counter(windows)
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len({i + j for i, x in enumerate(windows) if seen[x] > 1 for j in range(3)}))


def periodic_runs(words):
    """Start, length and least period of each run, by comparing all words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted(((*run, q) for run, q in found.items()), key=lambda r: (r[0], r[2]))


def collapse_runs(text):
    """The runs of a text, and its words without those behind the first period of any run."""
    words = WORD.findall(text or "")
    runs = periodic_runs(words)
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def collocations(rows, least, top):
    """The best phrases of rows (lang, text), by counting all phrases of up to five words."""
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    within = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and f[(p[0], *p[i:j])] == a}
    found = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in within:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, n[lang], -score) for lang, best in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1)}
