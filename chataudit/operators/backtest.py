"""How many alerts the counting rules would have raised at other thresholds.

What a rule measures doesn't depend on its threshold. So each rule is measured
once over the whole schedule, at its lowest threshold, and the results are counted
by the measured value. Adding these up from the highest value down gives the
alerts at every threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chataudit.config import DEFAULT_GRID, DEFAULT_RULES, Grid, RuleConfig
from chataudit.operators import detectors as dt


@dataclass(frozen=True)
class CountingRule:
    """A rule that fires when a count reaches a threshold, the setting ``threshold`` of RuleConfig.

    ``measure`` returns either one row for each schedule point and subject with the
    count in column ``count``, or, without such a column, intervals of schedule
    points with equal counts.
    """

    name: str
    threshold: str
    log: str
    measure: Callable[[DataFrame, Grid, RuleConfig], DataFrame]
    count: "str | None" = None


COUNTING_RULES = (
    CountingRule("detect_password_spraying", "spraying_min_users", "requests", dt.detect_password_spraying, "ip_attempt_count"),
    CountingRule("detect_credential_stuffing", "stuffing_min_ips", "requests", dt.detect_credential_stuffing, "user_attempt_count"),
    CountingRule("detect_concurrent_sessions", "concurrent_min_ips", "requests", dt.detect_concurrent_sessions, "unique_ips"),
    CountingRule("detect_mass_delete", "mass_delete_min", "messages", dt.mass_delete_counts),
    CountingRule("detect_topic_enumeration", "enumeration_min_topics", "subscriptions", dt.detect_topic_enumeration, "subscription_attempts"),
    CountingRule("detect_off_hours", "off_hours_min", "requests", dt.off_hours_counts),
)


def measured(rule: CountingRule, log: DataFrame, lowest: int, highest: int, grid: Grid, rules: RuleConfig) -> DataFrame:
    """``rule``, ``user_id``, ``threshold`` (the highest one that the subject reaches) and at how many ``points`` it does."""
    rows = rule.measure(log, grid, replace(rules, **{rule.threshold: lowest}))
    n, points = (F.col(rule.count), F.lit(1)) if rule.count else (F.col("n"), (F.col("q") - F.col("p")) / grid.step)
    return rows.where(n >= lowest).select(
        F.lit(rule.name).alias("rule"), "user_id", F.least(n, F.lit(highest)).cast("int").alias("threshold"), points.cast("long").alias("points"))


def backtest_thresholds(requests: DataFrame, messages: DataFrame, subscriptions: DataFrame, grid: Grid = DEFAULT_GRID,
                        rules: RuleConfig = DEFAULT_RULES, counting: "tuple[CountingRule, ...]" = COUNTING_RULES) -> DataFrame:
    """For each rule and each threshold from half its setting to twice that: ``candidates`` and different ``subjects``.

    Thresholds at which nothing fires have a row too. Open incidents suppress nothing.
    """
    logs = {"requests": requests, "messages": messages, "subscriptions": subscriptions}
    ranges = {rule: (-(-getattr(rules, rule.threshold) // 2), 2 * getattr(rules, rule.threshold)) for rule in counting}
    found = reduce(DataFrame.unionByName, [measured(rule, logs[rule.log], *ranges[rule], grid, rules) for rule in counting])
    reached = found.groupBy("rule", "user_id", "threshold").agg(F.sum("points").alias("points"))
    # A subject has at most one row for each threshold, and counts at all up to its highest one.
    highest = F.max("threshold").over(Window.partitionBy("rule", "user_id"))
    by_value = reached.withColumn("subjects", (F.col("threshold") == highest).cast("long")).drop("user_id")
    none = requests.sparkSession.createDataFrame(
        [(rule.name, t, 0, 0) for rule, (low, high) in ranges.items() for t in range(low, high + 1)],
        "rule string, threshold int, points long, subjects long")
    totals = by_value.unionByName(none).groupBy("rule", "threshold").agg(F.sum("points").alias("points"), F.sum("subjects").alias("subjects"))
    above = Window.partitionBy("rule").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select("rule", "threshold", F.sum("points").over(above).alias("candidates"), F.sum("subjects").over(above).alias("subjects"))
