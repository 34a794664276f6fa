"""Detection rules: scenario thresholds and agreement with brute-force SQL."""

import glob
import os

import duckdb
import pytest

from builders import AS_OF, account, message, request, subscription, table
from chataudit.config import DAY_MS, HOUR_MS, MINUTE_MS, Grid
from chataudit.operators import detectors as dt
from chataudit.plans import detection
from chataudit.plans.detection_sql import DETECTION_SQL

AT = Grid.at(AS_OF)


def test_spraying_fires_for_the_busy_address_only(spark):
    rows = [request(-180 + i * 10, "LOGIN", f"user{i}", "6.6.6.6", "0") for i in range(12)]
    rows += [request(-100 + i, "LOGIN", f"other{i}", "7.7.7.7", "0") for i in range(5)]
    got = dt.detect_password_spraying(table(spark, "client_req_log", rows), AT).collect()
    assert [(r.user_id, r.ip_attempt_count) for r in got] == [("6.6.6.6", 12)]


def test_threshold_at_n_minus_one_and_n(spark):
    nine = [request(-100 + i, "LOGIN", "victim", f"9.9.9.{i}", "0") for i in range(9)]
    assert dt.detect_credential_stuffing(table(spark, "client_req_log", nine), AT).count() == 0
    ten = nine + [request(-5, "LOGIN", "victim", "9.9.9.99", "0")]
    assert dt.detect_credential_stuffing(table(spark, "client_req_log", ten), AT).count() == 1


def test_look_back_includes_both_ends(spark):
    rows = [request(-300, "LOGIN", f"u{i}", "5.5.5.5", "0") for i in range(5)]
    rows += [request(0, "LOGIN", f"v{i}", "5.5.5.5", "0") for i in range(5)]
    rows += [request(1, "LOGIN", "late", "5.5.5.5", "0")]
    got = dt.detect_password_spraying(table(spark, "client_req_log", rows), AT).collect()
    assert [r.ip_attempt_count for r in got] == [10]


def test_concurrent_mass_delete_enumeration_off_hours(spark):
    reqs = [request(-300 + i, "HI", "roamer", f"3.3.3.{i % 3}") for i in range(6)]
    assert dt.detect_concurrent_sessions(table(spark, "client_req_log", reqs), AT).first().unique_ips == 3
    dels = [message(-30 + i, "DELETE", "wiper", "t", i) for i in range(12)]
    dels.append(dict(dels[0]))
    assert dt.detect_mass_delete(table(spark, "message_log", dels), AT).first().delete_count == 12
    subs = [subscription(-300 + i, "CREATE", "crawler", f"grp{i}") for i in range(6)]
    assert dt.detect_topic_enumeration(table(spark, "subscription_log", subs), AT).first().subscription_attempts == 6
    # 22 requests just before 02:00 Moscow time (23:00 UTC).
    night = AS_OF - (AS_OF % DAY_MS) - HOUR_MS
    rows = [request((night - AS_OF) / 1000 - 60 + i, "PUB", "owl") for i in range(22)]
    got = dt.detect_off_hours(table(spark, "client_req_log", rows), Grid.at(night)).first()
    assert got.request_count == 22


def _hours(user, counts, start_hours_ago):
    rows = []
    for h, n in enumerate(counts):
        base = -(start_hours_ago - h) * 3600
        rows += [message(base + i, "CREATE", user, "t", i) for i in range(n)]
    return rows


def test_volume_anomaly_ratio(spark):
    at = Grid.at(AS_OF - AS_OF % HOUR_MS + 30 * MINUTE_MS)
    fire = _hours("loud", [5, 5, 5], 30) + [message(-600 - i, "CREATE", "loud", "t", i) for i in range(50)]
    got = dt.detect_volume_anomaly(table(spark, "message_log", fire), at).collect()
    assert len(got) == 1 and got[0].median_hourly == 5 and got[0].median_ratio == 10.0
    calm = _hours("loud", [5, 5, 5], 30) + [message(-600 - i, "CREATE", "loud", "t", i) for i in range(49)]
    assert dt.detect_volume_anomaly(table(spark, "message_log", calm), at).count() == 0
    spread = _hours("loud", [1, 2, 6], 30) + [message(-600 - i, "CREATE", "loud", "t", i) for i in range(50)]
    assert dt.detect_volume_anomaly(table(spark, "message_log", spread), at).count() == 0


def test_inactive_activation(spark):
    reqs = [request(-1000 - i, "PUB", u) for u in ("old", "never", "recent") for i in range(5)]
    reqs += [request(-5 * 86400, "LOGIN", "someone")]
    accts = [account(-31 * 86400, "UPDATE", "old"), account(-29 * 86400, "UPDATE", "recent")]
    got = dt.detect_inactive_activation(table(spark, "client_req_log", reqs), table(spark, "account_log", accts), AT)
    assert sorted((r.user_id, r.last_activity_ts == 0) for r in got.collect()) == [("never", True), ("old", False)]


def test_privilege_escalation_per_role_tag(spark):
    accts = [account(-60, "UPDATE", "boss", tags=["role:admin", "role:ops", "lang:en"]),
             account(-60, "CREATE", "new", tags=["role:admin"])]
    got = dt.detect_privilege_escalation(table(spark, "account_log", accts), AT).collect()
    assert sorted(r.role_change for r in got) == ["role:admin", "role:ops"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(sf001, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name", sorted(DETECTION_SQL))
def test_rules_match_brute_force(spark, sf001, duck, name):
    expected = duck.execute(DETECTION_SQL[name]).df()
    cols = list(expected.columns)
    got = getattr(detection, name)(spark, sf001).toPandas()[cols]
    norm = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row)
                             for row in df.itertuples(index=False))
    assert norm(got) == norm(expected)


def test_dormant_threshold_counts_logins_per_user(spark):
    """Ten users log in once in the same hour: the median is 1 per user and hour, not 10."""
    reqs = [request(-5 * 86400, "LOGIN", f"someone{i}") for i in range(10)]
    reqs += [request(-1000 - i, "PUB", "old") for i in range(5)]
    accts = table(spark, "account_log", [account(-31 * 86400, "UPDATE", "old")])
    assert dt.detect_inactive_activation(table(spark, "client_req_log", reqs), accts, AT).count() == 1


def test_run_report_names_a_failing_rule(spark, sf001):
    from chataudit.plans import detection

    def detect_broken(spark, folder):
        raise ValueError("no such log " + "x" * 1000)

    rows = detection.detection_run_report(spark, sf001, (detection.detect_mass_delete, detect_broken))
    found = {r["rule"]: r for r in rows.groupBy("rule").agg({"candidates": "sum", "error": "max", "as_of": "count"}).collect()}
    assert found["detect_mass_delete"]["sum(candidates)"] == detection.detect_mass_delete(spark, sf001).count()
    assert found["detect_broken"]["max(error)"].endswith("x" * 1000)
    assert found["detect_broken"]["count(as_of)"] == found["detect_mass_delete"]["count(as_of)"]
