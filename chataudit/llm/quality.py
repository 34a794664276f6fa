"""Text quality by weak supervision: rules vote or abstain, and their accuracies are learnt.

Counters of every text feed a set of rules. Each rule votes good (1) or bad (0),
or abstains (null). How often each pattern of votes occurs is counted over the
whole table; expectation-maximisation on those counts estimates how often each
rule votes on good and on bad texts, which is how far its votes can be trusted. The posterior probability of a
good text replaces a demand that all rules pass: one bad vote of a rule that is
often wrong doesn't reject a text.

All work on rows runs as DataFrame expressions. The driver gets the number of
texts for each combination of votes, at most 3 ** rules numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chataudit.llm.text import materialize

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Bits of the number that holds a window's place; the other bits hold its hash.
PLACE_BITS = 26

#: Before any text is seen: the share of good texts, and how often a rule votes bad, abstains and votes good on good and on bad texts.
PRIOR = 0.8
ON_GOOD, ON_BAD = (0.05, 0.15, 0.8), (0.4, 0.3, 0.3)

#: The columns that ``judge`` adds to those it keeps.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counters(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with counts of each whole text.

    ``n_words``: runs of characters other than BLANKS; ``word_chars``: their
    characters; ``n_symbols``: characters of SYMBOLS; ``n_dup_lines``: lines
    with a word that equal an earlier line; ``n_repeat_words``: words in windows
    of three words that occur twice or more in the text, the first one included.
    A null text counts like an empty one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    df = df.withColumns({"_words": F.array_remove(F.split(whole, f"[{BLANKS}]+"), ""), "_lines": lines})
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
                                lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))})
    # Most texts repeat no window; only the others are sorted.
    repeated = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), bind(
        F.sort_array(F.transform("_windows", lambda x, i: F.shiftleft(x, PLACE_BITS).bitwiseOR(i.cast("long")))),
        lambda windows: bind(repeat_starts(windows, F.col("_words")), covered_words)))
    return df.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")).drop("_words", "_lines", "_windows")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeat_starts(windows: Column, words: Column) -> Column:
    """Where the windows begin that occur twice or more, in order.

    ``windows`` is sorted and has the hash of each window above PLACE_BITS bits
    that tell where it begins, so repeats lie next to each other. If different
    windows share such a hash, which is rare, they are sorted by their words.
    """
    place = lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
    same_hash = lambda x, other: F.coalesce(F.shiftright(x.bitwiseXOR(other), PLACE_BITS) == 0, F.lit(False))
    same_words = lambda x, other: F.coalesce(reduce(Column.__and__, [
        F.get(words, place(x) + i) == F.get(words, place(other) + i) for i in range(3)]), F.lit(False))
    same_fields = lambda x, other: F.coalesce(reduce(Column.__and__, [x[c] == other[c] for c in "abc"]), F.lit(False))

    def next_to(items: Column, same: Callable[[Column, Column], Column]) -> Column:
        return F.filter(items, lambda x, i: same(x, F.get(items, i + 1)) | same(x, F.get(items, i - 1)))

    by_words = F.sort_array(F.transform(windows, lambda x: F.struct(
        *[F.get(words, place(x) + i).alias(c) for i, c in enumerate("abc")], place(x).alias("place"))))
    clash = F.size(F.filter(windows, lambda x, i: same_hash(x, F.get(windows, i + 1)) & ~same_words(x, F.get(windows, i + 1)))) > 0
    return F.sort_array(F.when(clash, bind(by_words, lambda w: F.transform(next_to(w, same_fields), lambda x: x["place"])))
                        .otherwise(F.transform(next_to(windows, same_hash), place)))


def covered_words(starts: Column) -> Column:
    """How many words the windows of three words cover that begin at the sorted ``starts``."""
    new = F.transform(starts, lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(3)), F.lit(3)))
    return F.aggregate(new, F.lit(0), lambda total, x: total + x)


def rules() -> dict[str, Column]:
    """The vote of each rule on the counts of one text: 1 for good, 0 for bad, null if it abstains.

    Symbols and repeated words have a strict and a lenient rule each, so heavy faults
    get two bad votes and slight ones get one. On a text without words just ``length`` votes.
    """
    n = F.col("n_words")
    mean = F.try_divide("word_chars", "n_words")
    vote = lambda value, good, bad: F.when(value > bad, 0).when(value <= good, 1)
    votes = {
        "symbols": vote(F.col("n_symbols"), 0.005 * n, 0.05 * n),
        "many_symbols": vote(F.col("n_symbols"), 0.05 * n, 0.2 * n),
        "repeated_words": vote(F.col("n_repeat_words"), 0.1 * n, 0.3 * n),
        "many_repeated_words": vote(F.col("n_repeat_words"), 0.3 * n, 0.5 * n),
        "repeated_lines": vote(F.col("n_dup_lines"), F.lit(0), F.lit(1)),
        "word_length": F.when(~mean.between(3.5, 7), 0).when(mean.between(4, 6), 1),
    }
    return {name: F.when(n > 0, vote) for name, vote in votes.items()} | {"length": F.when(n < 20, 0).when(n >= 50, 1)}


def posterior(prior: float, voting: "dict[str, tuple]") -> Column:
    """The probability that a text is good, given the votes on it.

    ``voting``: by rule, its shares of bad votes, abstentions and good votes, on good and on bad texts.
    """
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, shares in voting.items():
        bad, none, good = (F.lit(math.log(on_good / on_bad)) for on_good, on_bad in zip(*shares))
        odds += F.when(F.col(name) == 0, bad).when(F.col(name) == 1, good).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def learn(patterns: "dict[tuple[int | None, ...], int]", names: "list[str]", rounds: int = 50) -> "tuple[float, dict[str, tuple]]":
    """The share of good texts, and how often each rule votes bad, abstains and votes good on good and on bad ones.

    Expectation-maximisation. ``patterns``: how many texts there are for each
    combination of votes, in the order of ``names``. All rules start equal.
    Pseudo-counts of a thousandth of the table hold the start, so a rule that
    never votes says nothing.
    """
    order = (0, None, 1)
    prior, voting = PRIOR, {name: (ON_GOOD, ON_BAD) for name in names}
    total = sum(patterns.values())
    held = total / 1000
    for _ in range(rounds if total else 0):
        good = {}
        for votes, n in patterns.items():
            odds = prior / (1 - prior)
            for vote, (on_good, on_bad) in zip(votes, voting.values()):
                odds *= on_good[order.index(vote)] / on_bad[order.index(vote)]
            good[votes] = n * odds / (1 + odds)
        all_good = sum(good.values())
        prior = (all_good + PRIOR * held) / (total + held)
        for i, name in enumerate(names):
            on_good = [sum(g for votes, g in good.items() if votes[i] == vote) for vote in order]
            on_all = [sum(n for votes, n in patterns.items() if votes[i] == vote) for vote in order]
            voting[name] = (tuple((g + start * held) / (all_good + held) for g, start in zip(on_good, ON_GOOD)),
                            tuple((n - g + start * held) / (total - all_good + held) for n, g, start in zip(on_all, on_good, ON_BAD)))
    return prior, voting


def judge(df: DataFrame, text: str = "text", keep: "list[str] | None" = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) with COUNTS, the votes and ``quality``.

    ``quality`` is the posterior probability that the text is good. Rows aren't
    dropped; null and empty texts get the verdict of a text without words.
    Columns of ``df`` that have the name of an added one are replaced.
    """
    votes = rules()
    added = {*COUNTS, *votes, "quality"}
    kept = [F.col(f"`{c}`") for c in (df.columns if keep is None else keep) if c.lower() not in added]
    whole = df.select(F.struct(*kept).alias("kept"), F.col(text).alias("text")) if kept else df.select(F.col(text).alias("text"))
    counted = materialize(counters(whole).select(*(["kept.*"] if kept else []), *COUNTS), "quality-counts").withColumns(votes)
    # At most 3 ** rules rows reach the driver, whatever the input.
    patterns = counted.groupBy(*votes).count().collect()
    return counted.withColumn("quality", posterior(*learn({tuple(row)[:-1]: row["count"] for row in patterns}, list(votes))))
