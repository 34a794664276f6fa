"""Feed jobs over a folder of log tables, with the service's default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.functions.labels import simple_label, event_label
from chataudit.operators import events as ev
from chataudit.operators import feed
from chataudit.plans.tables import Tables

#: The busiest account, used as the default timeline user.
DEFAULT_TIMELINE_USER = "usrSysRelayB0t"


def request_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every request as a canonical event, one row per log_id."""
    t = Tables(spark, folder)
    return ev.request_events(t.requests).dropDuplicates(["event_id"])


def message_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every message record as a canonical event, one row per log_id."""
    t = Tables(spark, folder)
    return ev.message_events(t.messages).dropDuplicates(["event_id"])


def subscription_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscription change as a canonical event, one row per log_id."""
    t = Tables(spark, folder)
    return ev.subscription_events(t.subscriptions).dropDuplicates(["event_id"])


def classify_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw request type with its simple label and number of requests."""
    t = Tables(spark, folder)
    req = t.requests.select(F.coalesce("msg_type", F.lit("")).alias("msg_type"), "log_id")
    counted = req.groupBy("msg_type").agg(F.count_distinct("log_id").alias("rows"))
    return counted.select("msg_type", simple_label("msg_type").alias("label"), "rows")


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's canonical event type, one row per log_id."""
    t = Tables(spark, folder)
    req = t.requests.select(
        "log_id", "msg_type",
        event_label("msg_type", "sub_topic", "get_what", "set_topic", "del_what").alias("event_type"),
    )
    return req.dropDuplicates(["log_id"])


def event_search(spark: SparkSession, folder: str) -> DataFrame:
    """The whole unified feed of requests and messages, newest first."""
    t = Tables(spark, folder)
    return feed.search_events(t.requests, t.messages)


def event_feed_page(spark: SparkSession, folder: str) -> DataFrame:
    """The first page (100 events) of the unified feed with its has-more flag."""
    t = Tables(spark, folder)
    return feed.event_feed_page(t.requests, t.messages)


def event_by_id(spark: SparkSession, folder: str, event_id: "str | None" = None) -> DataFrame:
    """Point lookup of one event; by default the id of the newest request."""
    t = Tables(spark, folder)
    if event_id is None:
        newest = t.requests.orderBy(F.col("log_timestamp").desc(), F.col("log_id").desc()) \
            .select("log_id").limit(1).collect()
        event_id = newest[0][0] if newest else ""
    return feed.event_by_id(t.requests, t.messages, event_id)


def auth_events(spark: SparkSession, folder: str) -> DataFrame:
    """All authentication events, newest first."""
    t = Tables(spark, folder)
    return feed.auth_events(t.requests)


def user_timeline(spark: SparkSession, folder: str, user_id: str = DEFAULT_TIMELINE_USER) -> DataFrame:
    """The busiest account's timeline across all three logs, newest first."""
    t = Tables(spark, folder)
    return feed.user_timeline(t.requests, t.messages, t.subscriptions, user_id)


def user_timeline_page(spark: SparkSession, folder: str,
                       user_id: str = DEFAULT_TIMELINE_USER) -> DataFrame:
    """The first page (100 rows) of the busiest account's timeline."""
    t = Tables(spark, folder)
    return feed.user_timeline_page(t.requests, t.messages, t.subscriptions, user_id)


def auth_events_page(spark: SparkSession, folder: str) -> DataFrame:
    """The first page (100 events) of the authentication feed with its has-more flag."""
    t = Tables(spark, folder)
    return feed.auth_events_page(t.requests)
