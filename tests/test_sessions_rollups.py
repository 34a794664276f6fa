"""Session summaries and the rollups behind the analytics."""

from pyspark.sql import functions as F

from builders import AS_OF, request, table
from chataudit.config import DAY_MS, HOUR_MS
from chataudit.operators import rollups as ru
from chataudit.operators import sessions as se
from chataudit.plans.analytics import partial_daily_types


def test_sessions_latest_first(spark):
    rows = [request(-1800, "HI", "u1", "1.1.1.1", session="A"), request(-1200, "PUB", "u1", "1.1.1.1", session="A"),
            request(-600, "PUB", "u1", "1.1.1.1", session="A"), request(-900, "HI", "u2", "2.2.2.2", session="B"),
            request(-300, "PUB", "u2", "3.3.3.3", session="B"), request(-100, "PUB", "", "", session="")]
    page = se.session_page(table(spark, "client_req_log", rows)).collect()
    assert [(r.session_id, r.duration_seconds, r.event_count, len(r.ip_addresses)) for r in page] == \
        [("B", 600, 2, 2), ("A", 1200, 3, 1)]


def test_duration_counts_second_boundaries(spark):
    rows = [request(0.9, "HI", session="S"), request(1.1, "PUB", session="S")]
    got = se.session_summaries(table(spark, "client_req_log", rows)).first()
    assert got.duration_seconds == 1


def test_summary_scenario(spark):
    rows = ([request(-10 - i, "LOGIN", "userA") for i in range(15)]
            + [request(-100 - i, "PUB", "userA") for i in range(32)]
            + [request(-200 - i, "DEL", "userB") for i in range(3)]
            + [request(-300, "SUB", "userB"), request(-301, "pub", "userB")])
    req = table(spark, "client_req_log", rows)
    lo, hi = AS_OF - DAY_MS, AS_OF + DAY_MS
    by_type = {r.label: r["count"] for r in ru.events_by_type(ru.rollup_daily_types(req), lo, hi).collect()}
    assert by_type == {"auth.login": 15, "message.create": 33, "message.delete": 3, "unknown.SUB": 1}
    top = [(r.user_id, r["count"], r.rank) for r in ru.top_users(ru.rollup_daily_users(req), lo, hi).collect()]
    assert top == [("userA", 47, 1), ("userB", 5, 2)]


def test_hour_bounds_drop_partial_first_hour(spark):
    hour = AS_OF - AS_OF % HOUR_MS
    rows = [request((hour - AS_OF) / 1000 + 10, "LOGIN"), request((hour - AS_OF) / 1000 + 3700, "LOGIN")]
    load = ru.rollup_hourly_load(table(spark, "client_req_log", rows))
    got = ru.timeseries_hourly(load, "auth.login", hour + 1000, hour + HOUR_MS + 5).collect()
    assert [(r.ts, r.value) for r in got] == [(hour + HOUR_MS, 1)]


def test_partials_merge_to_batch_rollup(spark, sf001):
    from chataudit.plans.tables import Tables
    req = Tables(spark, sf001).requests
    merged = ru.merge_rollup(partial_daily_types(req))
    whole = sorted(tuple(r) for r in ru.rollup_daily_types(req).collect())
    assert sorted(tuple(r) for r in merged.collect()) == whole
    assert sorted(tuple(r) for r in ru.merge_rollup(merged).collect()) == whole
