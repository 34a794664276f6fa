"""Thresholds replayed over the schedule, and incidents through detection and triage."""

import os
from collections import Counter
from dataclasses import replace


from pyspark.sql import functions as F

from builders import AS_OF, account, message, request, subscription, table, ts
from chataudit.config import DEFAULT_RULES, Grid
from chataudit.operators import detectors
from chataudit.operators.backtest import COUNTING_RULES, backtest_thresholds
from chataudit.operators.incident_cycle import IncidentCycle
from chataudit.plans import detection


def test_default_thresholds_give_the_rules_own_rows(spark, sf001):
    found = {(r.rule, r.threshold): (r.candidates, r.subjects) for r in detection.backtest_thresholds(spark, sf001).collect()}
    for rule in COUNTING_RULES:
        default = getattr(DEFAULT_RULES, rule.threshold)
        rows = [r.user_id for r in getattr(detection, rule.name)(spark, sf001).select("user_id").collect()]
        assert found[rule.name, default] == (len(rows), len(set(rows)))
        series = [found.pop((rule.name, t)) for t in range(-(-default // 2), 2 * default + 1)]
        assert all(a[i] >= b[i] for a, b in zip(series, series[1:]) for i in (0, 1))
    assert not found


def test_every_threshold_against_the_rule_run_at_it(spark):
    """Made-up bursts: each rule is run again at each threshold."""
    grid = Grid(AS_OF - 600_000, AS_OF + 1_200_000)
    req = table(spark, "client_req_log", [request(i * 40, "LOGIN", f"u{i % 7}", f"9.9.9.{i % 17}", "0") for i in range(25)])
    msg = table(spark, "message_log", [message(t, "DELETE", u, seq=i) for u, n in (("a", 12), ("b", 23)) for i in range(n) for t in [290 + i]])
    sub = table(spark, "subscription_log", [subscription(i, "CREATE", "a", f"grp{i}") for i in range(7)])
    logs = {"requests": req, "messages": msg, "subscriptions": sub}
    found = {(r.rule, r.threshold): (r.candidates, r.subjects) for r in backtest_thresholds(req, msg, sub, grid).collect()}
    for rule in COUNTING_RULES:
        default = getattr(DEFAULT_RULES, rule.threshold)
        for t in {-(-default // 2), default, default + 2, 2 * default}:
            rows = getattr(detectors, rule.name)(logs[rule.log], grid, replace(DEFAULT_RULES, **{rule.threshold: t})).collect()
            assert found[rule.name, t] == (len(rows), len({r.user_id for r in rows}))


def cycles(spark):
    """Two spraying addresses, one of which goes on after triage, and one role change seen on both sides of it."""
    rows = [request(t + i, "LOGIN", f"u{i}", ip, "0") for i in range(12) for t, ip in ((-200, "6.6.6.6"), (-200, "7.7.7.7"), (100, "6.6.6.6"))]
    empty = lambda name: table(spark, name, [])
    incidents = table(spark, "incident_log", [dict(
        incident_id=f"00000000-0000-4000-8000-00000000000{i}", type="mass_delete", status=status, user_id="u", details="{}",
        detected_at=at, updated_at=at) for i, (status, at) in enumerate([("open", ts(-9000)), ("confirmed", ts(-9000)), ("open", ts(5000))])])
    logs = (table(spark, "client_req_log", rows), empty("message_log"), empty("subscription_log"),
            table(spark, "account_log", [account(-50, "UPDATE", "boss", tags=["role:admin"])]), incidents)
    dismiss = lambda seen: seen.select("incident_id", F.lit("dismissed").alias("status"))
    return lambda root: IncidentCycle(*logs, dismiss, root, AS_OF, Grid(AS_OF - 600_000, AS_OF + 600_000))


def state(df) -> Counter:
    return Counter((r.type, r.status, r.user_id) for r in df.collect())


def test_dismissed_behaviour_that_goes_on_is_reported_again(spark, scratch):
    cycle = cycles(spark)
    whole = cycle(os.path.join(scratch, "whole")).run()
    assert state(whole) == Counter({
        ("brute_force", "dismissed", "6.6.6.6"): 1, ("brute_force", "dismissed", "7.7.7.7"): 1, ("brute_force", "open", "6.6.6.6"): 1,
        ("privilege_escalation", "dismissed", "boss"): 1, ("mass_delete", "dismissed", "u"): 1, ("mass_delete", "confirmed", "u"): 1,
        ("mass_delete", "open", "u"): 1})
    stopped = os.path.join(scratch, "stopped")
    for stage in IncidentCycle.STAGES:
        cycle(stopped).run(until=stage)
    again = cycle(stopped)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(again.run()) == rows(whole)
    again.detect_after()
    again.triage()
    assert rows(again.run()) == rows(whole)
