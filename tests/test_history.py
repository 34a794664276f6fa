"""States over time and stored rollups, against SQL that compares all records, and in small made-up cases."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from builders import AS_OF, account, message, subscription, table
from chataudit.operators import periods, threads
from chataudit.plans import analytics, detection, history, reports
from chataudit.plans.history_sql import HISTORY_SQL

JOBS = {"message_audience": history.message_audience, "role_history": history.role_history,
        "message_threads": history.message_threads, "missing_messages": history.missing_messages,
        "attack_outcomes": detection.attack_outcomes,
        "daily_summaries": analytics.daily_summaries, "enforce_retention": reports.enforce_retention}


def plain(rows) -> list:
    return sorted((tuple(x.date() if isinstance(x, dt.datetime) else x for x in r) for r in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, name, folder):
    folder = os.path.join(data_root, folder)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    con = duckdb.connect()
    con.execute("SET TimeZone='America/New_York'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    expected = con.execute(HISTORY_SQL[name])
    columns = [c[0] for c in expected.description]
    got = JOBS[name](spark, folder).select(*columns).collect()
    assert len(got) > 0 and plain(got) == plain(expected.fetchall())


def test_audience_over_many_blocks(spark):
    """Members stay over blocks without records; a join at a message's own time counts; copies don't."""
    hour = 3600
    left = subscription(9 * hour, "DELETE", "usrB")
    subs = [subscription(0, "CREATE", "usrA"), subscription(0, "CREATE", "usrB"), left, left, subscription(0, "CREATE", ""),
            subscription(30 * hour, "UPDATE", "usrC"), subscription(900 * hour, "DELETE", "usrA"), subscription(0, "CREATE", "usrD", "grp2")]
    posts = [message(t * hour, "CREATE", seq=i) for i, t in enumerate([-1, 0, 8.9, 9, 29, 30, 899, 900, 2000])]
    posts += [message(0, "UPDATE", seq=99), message(0, "CREATE", topic="grp9", seq=50), posts[1]]
    found = periods.message_audience(table(spark, "message_log", posts), table(spark, "subscription_log", subs)).collect()
    assert sorted((r.message_id, r.members) for r in found) == list(enumerate([0, 2, 2, 1, 1, 2, 2, 1, 1])) + [(50, 0)]


def test_role_periods(spark):
    """Confirmed, lost, regained and deleted roles, and two records at one time."""
    day = 86400
    rows = [account(0, "CREATE", tags=["role:ops", "lang:en"]), account(20 * day, "UPDATE", tags=["role:ops", "role:ops", "role:mod"]),
            account(40 * day, "UPDATE", tags=["role:mod"]), account(50 * day, "UPDATE", tags=["role:ops"]),
            account(60 * day, "DELETE", tags=["role:ops"]), account(0, "CREATE", "usr2", tags=["role:x"]), account(0, "UPDATE", "usr2", tags=["Role:y"]),
            account(5, "UPDATE", "usr3", tags=["role:admin"]), account(0, "CREATE", "", tags=["role:admin"])]
    found = periods.role_history(table(spark, "account_log", rows + rows[:2])).collect()
    at = lambda days: None if days is None else AS_OF + days * day * 1000
    assert sorted(map(tuple, found)) == sorted([
        ("usr1", "role:ops", at(0), at(40)), ("usr1", "role:ops", at(50), at(60)), ("usr1", "role:mod", at(20), at(50)),
        ("usr3", "role:admin", AS_OF + 5000, None)])


def test_copies_past_retention_lose_nothing_more(spark, data_root, scratch):
    """Kept rows, repeated ones included, are those of the log; the copies can be used like the logs."""
    folder, copy = os.path.join(data_root, "sf0.01"), os.path.join(scratch, "copy")
    first = {(r.table_name, r.month): (r.kept_rows, r.removed_rows) for r in reports.enforce_retention(spark, folder, target=copy).collect()}
    assert any(removed for _, removed in first.values()) and any(kept for kept, _ in first.values())
    spark.read.parquet(os.path.join(folder, "retention_policies.parquet")).write.parquet(os.path.join(copy, "retention_policies.parquet"))
    again = {(r.table_name, r.month): (r.kept_rows, r.removed_rows) for r in reports.enforce_retention(spark, copy).collect()}
    assert again == {key: (kept, 0) for key, (kept, _) in first.items() if kept}
    for name in {name for name, _ in first}:
        log, left = (spark.read.parquet(os.path.join(f, name + ".parquet")) for f in (folder, copy))
        assert left.schema == log.schema and left.select(left.columns[0]).exceptAll(log.select(log.columns[0])).count() == 0


def test_analytics_read_a_store_alone(spark, sf001):
    """Every analysis gives the same from stored rollups, and no answer reads the request log."""
    store = analytics.store_rollups(spark, sf001)
    for job in (analytics.events_by_type, analytics.top_users, analytics.activity_by_hour, analytics.analytics_summary,
                analytics.timeseries_hourly, analytics.timeseries_daily, analytics.daily_summaries):
        stored = job(spark, "/no/such/folder", store=store)
        assert all(store in f for f in stored.inputFiles())
        assert plain(stored.collect()) == plain(job(spark, sf001).collect())


def test_threads_of_any_length_and_odd_replies(spark):
    """Answers in a row, an answer to a message that was never logged, and headers that name no earlier message."""
    def post(seq, reply, t=0.0, action="CREATE"):
        return {**message(t, action, seq=seq), "msg_head": {} if reply is None else {"reply": reply}}

    rows = [post(i, f":{i - 1}") for i in range(1002, 1400)]
    rows += [post(5, ":2"), post(9, ":5"), post(12, ":12"), post(13, ":0"), post(14, ":3 "), post(15, "3"), post(16, ":\u0663"),
             post(17, ":" + "9" * 40), post(18, ":5\n"), post(19, ":005"), post(20, ":5"), post(20, None, 1.0), post(20, ":9", 2.0, "UPDATE")]
    got = {r.message_id: (r.parent_id, r.root_id, r.depth) for r in threads.message_threads(table(spark, "message_log", rows + rows[:50])).collect()}
    assert {i: got.pop(i) for i in range(1002, 1400)} == {i: (i - 1, 1001, i - 1001) for i in range(1002, 1400)}
    assert got == {5: (2, 2, 1), 9: (5, 2, 2), 19: (5, 2, 2)} | {i: (None, i, 0) for i in (*range(12, 19), 20)}
    assert threads.message_threads(table(spark, "message_log", [])).count() == 0


def test_missing_numbers_over_blocks(spark):
    """Gaps within and across blocks, after the newest logged message, and none before the first one."""
    messages = table(spark, "message_log", [message(i, "CREATE", seq=i) for i in (3, 4, 9, 31, 31)])
    reads = table(spark, "subscription_log", [{**subscription(0, "UPDATE"), "read_id": 40}, {**subscription(0, "UPDATE"), "recv_id": 33},
                                              subscription(0, "CREATE"), {**subscription(0, "UPDATE", topic="grp2"), "read_id": 7}])
    for block in (4, 100_000):
        got = sorted((r.first_id, r.last_id, r.messages, r.lost_after, r.lost_before) for r in threads.missing_messages(messages, reads, block).collect())
        assert got == [(5, 8, 4, AS_OF, AS_OF), (10, 30, 21, AS_OF, AS_OF), (32, 40, 9, AS_OF, None)]
