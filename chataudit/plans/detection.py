"""Detection jobs over a folder of log tables, on the default five-minute schedule."""

from __future__ import annotations

import warnings
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.config import DEFAULT_GRID, DEFAULT_RULES
from chataudit.operators import detectors as dt
from chataudit.operators import attacks, backtest
from chataudit.operators.detection import run_detection as _run
from chataudit.operators.incident_cycle import IncidentCycle
from chataudit.plans.tables import Tables
from chataudit.session import scratch_path


def detect_password_spraying(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses where many users failed to log in within five minutes."""
    return dt.detect_password_spraying(Tables(spark, folder).requests, DEFAULT_GRID, DEFAULT_RULES)


def detect_credential_stuffing(spark: SparkSession, folder: str) -> DataFrame:
    """Users failing to log in from many addresses within five minutes."""
    return dt.detect_credential_stuffing(Tables(spark, folder).requests, DEFAULT_GRID, DEFAULT_RULES)


def detect_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Users active from three or more addresses within fifteen minutes."""
    return dt.detect_concurrent_sessions(Tables(spark, folder).requests, DEFAULT_GRID, DEFAULT_RULES)


def detect_mass_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Authors deleting ten or more messages within a minute."""
    return dt.detect_mass_delete(Tables(spark, folder).messages, DEFAULT_GRID, DEFAULT_RULES)


def detect_volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Authors posting ten times their usual hourly median."""
    return dt.detect_volume_anomaly(Tables(spark, folder).messages, DEFAULT_GRID, DEFAULT_RULES)


def detect_topic_enumeration(spark: SparkSession, folder: str) -> DataFrame:
    """Users joining five or more topics within ten minutes."""
    return dt.detect_topic_enumeration(Tables(spark, folder).subscriptions, DEFAULT_GRID, DEFAULT_RULES)


def detect_inactive_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Dormant accounts suddenly making many requests."""
    t = Tables(spark, folder)
    return dt.detect_inactive_activation(t.requests, t.accounts, DEFAULT_GRID, DEFAULT_RULES)


def detect_off_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Users with twenty or more off-hours requests (Moscow time) within a day."""
    return dt.detect_off_hours(Tables(spark, folder).requests, DEFAULT_GRID, DEFAULT_RULES)


def detect_privilege_escalation(spark: SparkSession, folder: str) -> DataFrame:
    """Account updates carrying role tags, one row per tag and schedule point."""
    return dt.detect_privilege_escalation(Tables(spark, folder).accounts, DEFAULT_GRID, DEFAULT_RULES)


def run_detection(spark: SparkSession, folder: str) -> DataFrame:
    """All nine rules on the schedule, suppressed against the incident log, appended
    to a fresh incident store; returns the incidents opened. A failing rule gives a warning."""
    t = Tables(spark, folder)
    store = scratch_path(spark, "incident_store")
    work = scratch_path(spark, "detection_run")
    opened, report = _run(t.requests, t.messages, t.subscriptions, t.accounts, t.incidents,
                          store, work, DEFAULT_GRID, DEFAULT_RULES)
    for rule, error in report.failed.items():
        warnings.warn(f"detection rule {rule} failed: {error}")
    return opened


def incident_cycle(spark: SparkSession, folder: str, decide: Callable[[DataFrame], DataFrame], root: "str | None" = None) -> DataFrame:
    """The current incidents after detection, the triage that ``decide`` returns, and further detection.

    The incident log is kept below ``root`` (by default a fresh folder); a cycle
    that was stopped goes on there.
    """
    t = Tables(spark, folder)
    cycle = IncidentCycle(t.requests, t.messages, t.subscriptions, t.accounts, t.incidents, decide, root or scratch_path(spark, "incident_cycle"))
    return cycle.run().select("incident_id", "type", "status", "user_id", "detected_at", "updated_at")


def backtest_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of each counting rule over the whole schedule, at thresholds from half to twice its setting."""
    t = Tables(spark, folder)
    return backtest.backtest_thresholds(t.requests, t.messages, t.subscriptions)


#: The job of each rule.
RULE_JOBS = (detect_password_spraying, detect_credential_stuffing, detect_concurrent_sessions, detect_mass_delete,
             detect_volume_anomaly, detect_topic_enumeration, detect_inactive_activation, detect_off_hours,
             detect_privilege_escalation)


def detection_run_report(spark: SparkSession, folder: str, jobs=RULE_JOBS) -> DataFrame:
    """For each scheduled run and rule, the number of candidates, or the error of a rule that failed."""
    work = scratch_path(spark, "detection_report")
    runs = spark.range(DEFAULT_GRID.size).select((F.lit(DEFAULT_GRID.start) + F.col("id") * DEFAULT_GRID.step).alias("as_of"))

    def report(job) -> DataFrame:
        rule = F.lit(job.__name__).alias("rule")
        try:
            path = f"{work}/{job.__name__}"
            job(spark, folder).groupBy("as_of").count().write.parquet(path)
            found = spark.read.schema("as_of long, count long").parquet(path)
        except Exception as exc:  # a failing rule is reported and doesn't stop the others
            return runs.select("as_of", rule, F.lit(None).cast("long").alias("candidates"), F.lit(str(exc)).alias("error"))
        return runs.join(found, "as_of", "left").select(
            "as_of", rule, F.coalesce("count", F.lit(0)).cast("long").alias("candidates"), F.lit(None).cast("string").alias("error"))

    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return reduce(DataFrame.unionByName, pool.map(report, jobs))


def attack_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """For each account hit by a password attack: a later login from a new address, and what was done from there."""
    return attacks.attack_outcomes(Tables(spark, folder).requests, DEFAULT_GRID, DEFAULT_RULES)
