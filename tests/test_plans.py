"""Plan checks: filters reach the Parquet scan, columns are pruned, no Python UDFs."""

import io
import os
from contextlib import redirect_stdout

from chataudit.config import DEFAULT_GRID
from chataudit.operators import detectors as dt
from chataudit.operators import feed
from chataudit.plans import analytics, detection, feed as feed_jobs, reports
from chataudit.plans.tables import Tables


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feed_filters_are_pushed(spark, sf001):
    t = Tables(spark, sf001)
    p = plan(feed.search_events(t.requests, t.messages, user_id="usrSysRelayB0t",
                                from_ts=1741000000000, to_ts=1742000000000))
    assert "PushedFilters: [IsNotNull(sess_user_id), EqualTo(sess_user_id,usrSysRelayB0t)" in p \
        or "EqualTo(sess_user_id,usrSysRelayB0t)" in p
    assert "GreaterThanOrEqual(log_timestamp" in p and "LessThan(log_timestamp" in p
    assert "EqualTo(msg_from_user_id,usrSysRelayB0t)" in p


def test_analytics_read_only_the_days_asked_for(spark, sf001):
    day = (1741000000000, 1741080000000)
    for job in (analytics.timeseries_hourly, analytics.timeseries_daily, analytics.top_users,
                analytics.events_by_type, analytics.activity_by_hour, analytics.analytics_summary):
        p = plan(job(spark, sf001, from_ts=day[0], to_ts=day[1]))
        assert "GreaterThanOrEqual(log_timestamp" in p and "LessThan(log_timestamp" in p
    assert "EqualTo(msg_type,LOGIN)" in plan(analytics.timeseries_hourly(spark, sf001))


def test_report_moves_message_texts_only_for_its_rows(spark, sf001):
    lines = plan(reports.message_report(spark, sf001)).splitlines()
    scans = [line for line in lines if "ReadSchema" in line and "msg_seq_id" in line]
    assert any("msg_content" not in line for line in scans)


def test_no_python_udfs(spark, sf001):
    t = Tables(spark, sf001)
    for df in (feed_jobs.event_search(spark, sf001), analytics.analytics_summary(spark, sf001),
               reports.message_report(spark, sf001), detection.detect_off_hours(spark, sf001),
               dt.detect_volume_anomaly(t.messages, DEFAULT_GRID)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_topic_filter_skips_request_log(spark, sf001):
    t = Tables(spark, sf001)
    p = plan(feed.search_events(t.requests, t.messages, topic_id="grpTownSquare01"))
    assert "client_req_log" not in p and "message_log" in p
