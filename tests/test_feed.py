"""Unified feed, auth feed, timeline and keyset paging."""

from pyspark.sql import functions as F

from builders import account, message, request, subscription, table
from chataudit.operators import feed


def scenario(spark):
    reqs = [request(-600, "LOGIN", "u1", "10.0.0.1", "1"), request(-300, "LOGIN", "u1", "10.0.0.2", "0"),
            request(-180, "LOGIN", "u2", "10.0.0.3", "1"), request(-60, "BYE", "u1", "10.0.0.1", "1")]
    msgs = [message(-480, "CREATE", "u1", "t1", 1), message(-360, "CREATE", "u2", "t1", 2),
            message(-120, "UPDATE", "u1", "t1", 1), message(-60, "DELETE", "u1", "t2", 1)]
    # A retried insert repeats a row exactly.
    reqs.append(dict(reqs[0]))
    return table(spark, "client_req_log", reqs), table(spark, "message_log", msgs)


def test_auth_topic_and_user_filters(spark):
    req, msg = scenario(spark)
    auth = feed.auth_events(req).collect()
    assert len(auth) == 4 and sum(r.user_id == "u1" for r in auth) == 3
    assert {r.status for r in auth if r.ip == "10.0.0.2"} == {"failure"}
    assert feed.search_events(req, msg, topic_id="t1").count() == 3
    assert feed.search_events(req, msg, user_id="u1").count() == 6


def test_pages_cover_each_event_once(spark):
    req, msg = scenario(spark)
    full = [r.event_id for r in feed.search_events(req, msg, user_id="u1").collect()]
    seen, after = [], None
    while True:
        page = feed.event_feed_page(req, msg, after=after, limit=2, user_id="u1").collect()
        if not page:
            break
        seen += [r.event_id for r in page]
        after = (page[-1].timestamp, page[-1].event_id)
        if not page[0].has_more:
            break
    assert seen == full and len(seen) == 6


def test_position_beyond_end_gives_no_rows(spark):
    req, msg = scenario(spark)
    assert feed.event_feed_page(req, msg, after=(0, ""), limit=5).count() == 0


def test_type_filter_reads_raw_types(spark):
    req, msg = scenario(spark)
    got = feed.search_events(req, msg, event_type="message.create").collect()
    assert [r.event_type for r in got] == ["message.create", "message.create"]
    assert feed.search_events(req, msg, event_type="auth.logout").count() == 1


def test_event_by_id_prefers_requests(spark):
    req, msg = scenario(spark)
    rid = req.first().log_id
    got = feed.event_by_id(req, msg, rid).collect()
    assert len(got) == 1 and got[0].source == "request"
    assert feed.event_by_id(req, msg, "not-an-id").count() == 0


def test_timeline_order_and_sources(spark):
    reqs = table(spark, "client_req_log", [request(-600, "LOGIN", "u1"), request(-300, "BYE", "u1")])
    msgs = table(spark, "message_log", [message(-480, "CREATE", "u1"), message(-180, "UPDATE", "u1")])
    subs = table(spark, "subscription_log", [subscription(-540, "CREATE", "u1")])
    got = [r.event_type for r in feed.user_timeline(reqs, msgs, subs, "u1").collect()]
    assert got == ["message.edit", "auth.logout", "message.create", "subscription.join", "auth.login"]
    page = feed.user_timeline_page(reqs, msgs, subs, "u1", limit=2).collect()
    assert [r.has_more for r in page] == [True, True]


def test_a_row_with_thousands_of_copies_takes_two_scans(spark, monkeypatch):
    """Made-up rows: the newest one is stored 5,000 times, and others with equal times follow."""
    from chataudit.operators import paging
    rows = [(9, "x", "a")] * 5000 + [(8, "b", "a"), (8, "c", "a"), (8, "c", "a"), (7, "d", "a"), (6, "z", "a")] * 3
    df = spark.createDataFrame(rows, "timestamp long, event_id string, body string").repartition(5)
    scans = []
    collect = type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: scans.append(1) or collect(self))
    found = paging.first_distinct(df, 4)
    assert len(scans) == 2
    assert [(r.timestamp, r.event_id) for r in found.toLocalIterator()] == [(9, "x"), (8, "c"), (8, "b"), (7, "d")]
