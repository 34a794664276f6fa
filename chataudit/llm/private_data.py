"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Spans that match a kind's format and pass its check are always found. Beyond
these, generators with high recall propose overlapping spans in other formats
(numbers with other separators or without a plus sign, addresses with "(at)").
Boosted trees score the proposals by their format and context, and a threshold
for each kind, calibrated on held-out examples, selects those to redact.

The trees learn on a bounded sample of texts, drawn for each kind from the texts
that have it, so that rare kinds are learnt too. Examples are the spans that pass
their checks, each rewritten in another format, against the proposals that
aren't such spans. Texts are searched whole, row by row.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.llm.boosting import BoostedTrees
from chataudit.llm.text import materialize, with_text_columns

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

#: From a number's first sign to the first character that none of these formats has.
NUMBERS = re.compile(r"\+?[0-9][0-9 ().+-]*")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Proposals: numbers with any separators, and mail addresses that are spelt out.
ANY_NUMBER = re.compile(r"[+(]?[0-9](?:[ ()./_:+-]{0,3}[0-9])+")
SPELT_MAIL = re.compile(r"[\w.%+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64})+")

#: The share of selected spans that must be right on held-out examples.
PRECISION = 0.95


def luhn(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right counts double."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def checked_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each span that matches a format and passes its check, in order."""
    found, end = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append((start, 0, end))
    for run in NUMBERS.finditer(text):
        lo, hi = run.span()
        if hi - lo < 7:
            continue
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text, lo, hi) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text, lo, hi):
            digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text, lo, hi) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of spans that may be personal data; they may overlap."""
    found = [(m.start(), 0, m.end()) for m in SPELT_MAIL.finditer(text)] if "at)" in text or "at]" in text else []
    for m in ANY_NUMBER.finditer(text):
        if m.end() - m.start() < 7:
            continue
        # Numbers may stand side by side, so each row of neighbouring groups of digits may be one.
        groups = [g.span() for g in re.finditer("[0-9]+", m[0])]
        for i, (start, _) in enumerate(groups):
            start, digits = m.start() + start - (start > 0 and m[0][start - 1] in "+("), 0
            for j, (lo, hi) in enumerate(groups[i:], 1):
                digits += hi - lo
                if digits > 19:
                    break
                end = m.start() + hi
                if end - start >= 7:
                    found += [(start, kind, end) for kind, fits in (
                        (1, j == 4 and digits <= 12), (2, 12 <= digits), (3, 7 <= digits <= 15)) if fits]
    return found


class Taken:
    """The places in a text that spans cover, as separate stretches in order."""

    def __init__(self, spans: "list[tuple[int, int, int]]" = ()):
        self.starts, self.ends = [], []
        for start, _, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: "tuple[int, int, int]") -> bool:
        at = bisect_right(self.ends, span[0])
        return at < len(self.ends) and self.starts[at] < span[2]

    def add(self, span: "tuple[int, int, int]") -> None:
        """``span`` must meet no stretch so far."""
        at = bisect_right(self.ends, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[2])


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a span."""
    span = text[start:end]
    digits, groups = digits_of(span), [len(g) for g in re.findall("[0-9]+", span)] or [0]
    before, after = text[max(0, start - 20):start], text[end:end + 20]
    beside = before[-1:] + after[:1]
    return [kind, len(span), len(digits), len(groups), max(groups), min(groups), len(set(digits)),
            float(bool(digits) and luhn(digits)), max((int(g) for g in re.findall("[0-9]+", span[:20])), default=0) < 256,
            span[0] == "+", "(" in span, span.count("."), span.count("-"), span.count(" "), span.count("/") + span.count(":") + span.count("_"),
            any(c.isalnum() for c in beside), any(c in "\"'=#" for c in beside),
            sum(map(str.isdigit, before + after)), sum(map(str.isalpha, before + after))]


def rewritten(span: str, kind: int, choose: random.Random) -> str:
    """The same data in another format."""
    if kind == 0:
        return span.replace("@", choose.choice([" (at) ", "[at]", "(at)"]))
    if kind == 1:
        return span.replace(".", choose.choice([" . ", "-", ". "]))
    if kind == 2:
        return choose.choice([" ", "-", ".", "_", " - ", "/"]).join(re.findall("[0-9]{1,4}", digits_of(span)))
    # Phone numbers are also written without their country.
    local = choose.choice([span.lstrip("+"), re.sub(r"^\+[0-9]{1,3}[ ().-]+", "", span)])
    return choose.choice([local, re.sub("[ ().-]+", choose.choice("-./ "), local).strip("-./ ")])


@dataclass
class SpanModel:
    """Trees and thresholds that select proposals."""

    trees: "BoostedTrees | None" = None
    thresholds: list[float] = field(default_factory=lambda: [2.0] * len(KINDS))

    def select(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Proposals over their kind's threshold that overlap no known span nor a better proposal."""
        places = Taken(known)
        found = [s for s in proposals(text) if not places.meets(s)] if self.trees else []
        if not found:
            return []
        scores = self.trees.score(np.array([features(text, *s) for s in found], float))
        chosen = []
        for i in np.argsort(-scores, kind="stable"):
            s = found[i]
            if scores[i] >= self.thresholds[s[1]] and not places.meets(s):
                places.add(s)
                chosen.append(s)
        return chosen


def examples(text: str, choose: random.Random) -> list[list[float]]:
    """Features and label of the rewritten spans of a text, and of the proposals that aren't such spans.

    Half of the numbers get another number beside them, in their own format or rewritten.
    """
    known = checked_spans(text)
    places = Taken(known)
    rows = [features(text, *s) + [0.0] for s in proposals(text) if not places.meets(s)]
    for start, kind, end in known:
        span = rewritten(text[start:end], kind, choose)
        beside = choose.choice(["", choose.choice([" 12/25", " 123", f" {span}"])]) if kind else ""
        span = choose.choice([span, text[start:end]]) if beside else span
        around = text[max(0, start - 20):start] + span + beside + text[end:end + 20]
        at = min(20, start)
        rows += [features(around, b, k, e) + [float(k == kind and (not kind or b <= at + (span[0] in "+(") and digits_of(around[b:e]) == digits_of(span)))]
                 for b, k, e in proposals(around) if b < at + len(span) and at < e]
    return rows


def train(df: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 5_000, seed: int = 7,
          longest: int = 100_000) -> SpanModel:
    """Fit trees on the proposals in at most ``sample`` texts: an equal share (by hash) of those with each kind, and of all.

    Texts of ``longest`` characters or more aren't drawn, so that the sample fits into one task.
    """
    texts = (df.where(F.col(text).rlike("[0-9]|@")).select(F.xxhash64(key, text).alias("_order"), F.col(text).alias("_text"))
             .where(F.length("_text") < longest))

    def kinds(batches):
        for batch in batches:
            found = [(k, o) for o, t in zip(batch["_order"].to_pylist(), batch["_text"].to_pylist())
                     for k in {len(KINDS), *(k for _, k, _ in checked_spans(t))}]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.int32(), pa.int64()))], ["kind", "_order"])

    found = materialize(texts.mapInArrow(kinds, "kind int, _order long").distinct(), "private-kinds")
    share = sample // (len(KINDS) + 1)
    wanted = reduce(DataFrame.unionAll, (found.where(F.col("kind") == k).select("_order").orderBy("_order").limit(share) for k in range(len(KINDS) + 1)))
    chosen = texts.join(F.broadcast(wanted.distinct()), "_order").dropDuplicates(["_order"]).coalesce(1).sortWithinPartitions("_order")

    def run(batches):
        choose = random.Random(seed)
        for batch in batches:
            rows = [r for t in batch["_text"].to_pylist() for r in examples(t, choose)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["row"])

    rows = np.array([r[0] for r in chosen.mapInArrow(run, "row array<double>").collect()], float)
    if len(rows) < 50 or len(np.unique(rows[:, -1])) < 2:
        return SpanModel()
    held = np.random.default_rng(seed).random(len(rows)) < 1 / 3
    model = SpanModel(BoostedTrees(rows[~held, :-1], rows[~held, -1]))
    for kind in range(len(KINDS)):
        test = rows[held & (rows[:, 0] == kind)]
        if test[:, -1].sum() < 5:
            model.thresholds[kind] = PRECISION  # too few to calibrate: the trees must be as sure
            continue
        scores = model.trees.score(test[:, :-1])
        order = np.argsort(-scores)
        right = np.cumsum(test[order, -1]) / np.arange(1, len(test) + 1)
        enough = np.flatnonzero(right >= PRECISION)
        if len(enough):
            model.thresholds[kind] = max(0.5, float(scores[order[enough[-1]]]))
    return model


def find(df: DataFrame, model: SpanModel, text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """``df`` with ``private``: an array of (kind, start, end, checked), by start and kind.

    Places count characters; the end is exclusive. ``checked`` tells the spans
    that pass their kind's check from those that the model adds. Null and empty
    texts have none.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("checked", pa.bool_())])

    def start():
        def spans(value: "str | None") -> list[dict]:
            known = checked_spans(value or "")
            added = model.select(value or "", known)
            return [{"kind": KINDS[k], "start": b, "end": e, "checked": checked}
                    for b, k, e, checked in sorted([(*s, True) for s in known] + [(*s, False) for s in added])]

        return lambda column: [pa.array(map(spans, column.to_pylist()), pa.list_(kind))]

    return with_text_columns(df, text, "private array<struct<kind:string,start:int,end:int,checked:boolean>>", start, keep)
