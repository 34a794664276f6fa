"""One incident log through detection, triage and further detection.

The stages work on a stored log. Each one notes that it is done, so that a stopped
cycle goes on where it was. A stage that was stopped on the way can run again: it
adds only what is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.config import DEFAULT_GRID, DEFAULT_RULES, Grid, RuleConfig, ms
from chataudit.operators.detection import run_detection
from chataudit.operators.incidents import current_incidents, triage_versions
from chataudit.sources.schemas import INCIDENT_LOG
from chataudit.sources.sinks import append_new, read_if_exists, write_table

#: When the default cycle's triage takes place.
TRIAGE_AT_MS = ms("2025-04-01T00:00:00Z")


class IncidentCycle:
    """The stages over the logs given, with the incident log stored below ``root``.

    ``decide`` makes the triage decisions: it gets the current open incidents
    detected up to ``triage_at``, and returns rows of incident_id, status and,
    if any, comment.
    """

    def __init__(self, requests: DataFrame, messages: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                 incidents: DataFrame, decide: Callable[[DataFrame], DataFrame], root: str, triage_at: int = TRIAGE_AT_MS, grid: Grid = DEFAULT_GRID,
                 rules: RuleConfig = DEFAULT_RULES):
        self.spark = requests.sparkSession
        self.logs = (requests, messages, subscriptions, accounts)
        self.incidents, self.decide, self.root, self.triage_at, self.rules = incidents, decide, root.rstrip("/"), triage_at, rules
        self.log = f"{self.root}/incident_log"
        self.before = Grid(grid.start, min(triage_at, grid.end), grid.step)
        self.after = Grid(self.before.last + grid.step, grid.end, grid.step)

    def _fresh(self, name: str) -> str:
        return f"{self.root}/work/{name}-{uuid.uuid4().hex[:12]}"

    def copy(self) -> None:
        """Begin with the incidents known so far, repeated rows included."""
        append_new(self.incidents, self.log, ["incident_id", "updated_at"])

    def _detect(self, grid: Grid) -> None:
        none = self.spark.createDataFrame([], INCIDENT_LOG)
        _, report = run_detection(*self.logs, none, self.log, self._fresh("detection"), grid, self.rules)
        if report.failed:
            raise RuntimeError(f"detection rules failed: {report.failed}")

    def detect_before(self) -> None:
        """Detection up to the time of triage."""
        self._detect(self.before)

    def triage(self) -> None:
        """Apply the decisions on the open incidents detected so far."""
        current = current_incidents(self.spark.read.schema(INCIDENT_LOG).parquet(self.log))
        seen = current.where((F.col("status") == "open") & (F.unix_millis("detected_at") <= self.triage_at))
        path = self._fresh("triage")
        write_table(triage_versions(current, self.decide(seen), self.triage_at), path)
        append_new(self.spark.read.parquet(path), self.log, ["incident_id", "updated_at"])

    def detect_after(self) -> None:
        """Detection after triage. Dismissed incidents hold nothing back any more."""
        self._detect(self.after)

    STAGES = ("copy", "detect_before", "triage", "detect_after")

    def run(self, until: "str | None" = None) -> DataFrame:
        """Run the stages not done yet, up to ``until`` if given; returns the current incidents."""
        done = read_if_exists(self.spark, f"{self.root}/done", "stage string")
        done = set() if done is None else {r[0] for r in done.distinct().collect()}
        for stage in self.STAGES:
            if stage not in done:
                getattr(self, stage)()
                self.spark.createDataFrame([(stage,)], "stage string").write.mode("append").parquet(f"{self.root}/done")
            if stage == until:
                break
        return current_incidents(self.spark.read.schema(INCIDENT_LOG).parquet(self.log))
