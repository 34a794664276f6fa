"""The unified event feed: search, point lookup, auth feed and user timeline.

Filters are applied to the raw logs before anything else, on the raw
columns, so Parquet prunes row groups and columns; the narrow event rows are
then unioned and copies removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.functions.columns import ts_between
from chataudit.functions.labels import RAW_TO_MESSAGE_ACTION, raw_type_for_label
from chataudit.operators.events import (
    EVENT_COLUMNS,
    message_events,
    request_events,
    subscription_events,
)
from chataudit.operators.paging import clamp, keyset_page

AUTH_TYPES = ("LOGIN", "HI", "BYE", "REG")



def feed_order():
    return [F.col("timestamp").desc(), F.col("event_id").desc()]


def search_events_unordered(requests: DataFrame, messages: DataFrame, *, user_id=None,
                            actor_user_id=None, topic_id=None, event_type=None,
                            from_ts=None, to_ts=None, status=None,
                            dedupe: bool = True, keep_raw_time: bool = False) -> DataFrame:
    """Events of requests and messages passing the filters, one per event_id.

    ``user_id`` (else ``actor_user_id``) matches the request's or message's
    user; a topic filter reads messages only; ``event_type`` is one of the 13
    simple labels and matches the raw type (messages only for PUB, EDIT,
    DEL and HDEL).
    """
    who = user_id if user_id is not None else actor_user_id
    raw_type = raw_type_for_label(event_type) if event_type is not None else None
    parts = []
    if topic_id is None:
        req = requests.where(ts_between("log_timestamp", from_ts, to_ts))
        if who is not None:
            req = req.where(F.col("sess_user_id") == F.lit(who))
        if raw_type is not None:
            req = req.where(F.col("msg_type") == F.lit(raw_type))
        parts.append(request_events(req, keep_raw_time))
    if raw_type is None or raw_type in RAW_TO_MESSAGE_ACTION:
        msg = messages.where(ts_between("log_timestamp", from_ts, to_ts))
        if who is not None:
            msg = msg.where(F.col("msg_from_user_id") == F.lit(who))
        if topic_id is not None:
            msg = msg.where(F.col("msg_topic") == F.lit(topic_id))
        if raw_type is not None:
            msg = msg.where(F.col("action") == F.lit(RAW_TO_MESSAGE_ACTION[raw_type]))
        parts.append(message_events(msg, keep_raw_time))
    if not parts:
        return request_events(requests.limit(0))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    if status is not None:
        events = events.where(F.col("status") == F.lit(status))
    return events.dropDuplicates(["event_id"]) if dedupe else events


def search_events(requests: DataFrame, messages: DataFrame, **filters) -> DataFrame:
    """The filtered feed, newest first (timestamp desc, then event_id desc).

    A range that ends at or before its start is refused.
    """
    if filters.get("from_ts") is not None and filters.get("to_ts") is not None and filters["to_ts"] <= filters["from_ts"]:
        raise ValueError("to_ts must be later than from_ts")
    return search_events_unordered(requests, messages, **filters).orderBy(*feed_order())


def event_feed_page(requests: DataFrame, messages: DataFrame, after=None, limit=100,
                    **filters) -> DataFrame:
    """One keyset page of the filtered feed; limit is clamped to 1..1000."""
    n = clamp(limit, 1, 1000, 100)
    rows = search_events_unordered(requests, messages, dedupe=False, keep_raw_time=True, **filters)
    return keyset_page(rows, after, n)


def event_by_id(requests: DataFrame, messages: DataFrame, event_id: str) -> DataFrame:
    """The request event with this id, else the message event, else no row."""
    req = request_events(requests.where(F.col("log_id") == F.lit(event_id)))
    msg = message_events(messages.where(F.col("log_id") == F.lit(event_id)))
    both = (req.withColumn("source", F.lit("request")).withColumn("_p", F.lit(0))
            .unionByName(msg.withColumn("source", F.lit("message")).withColumn("_p", F.lit(1))))
    return both.orderBy("_p").limit(1).drop("_p")


def auth_events_unordered(requests: DataFrame, user_id=None, from_ts=None, to_ts=None,
                          dedupe: bool = True, keep_raw_time: bool = False) -> DataFrame:
    req = requests.where(F.col("msg_type").isin(*AUTH_TYPES))
    req = req.where(ts_between("log_timestamp", from_ts, to_ts))
    if user_id is not None:
        req = req.where(F.col("sess_user_id") == F.lit(user_id))
    events = request_events(req, keep_raw_time)
    return events.dropDuplicates(["event_id"]) if dedupe else events


def auth_events(requests: DataFrame, user_id=None, from_ts=None, to_ts=None) -> DataFrame:
    """Login, session start, logout and registration events, newest first."""
    return auth_events_unordered(requests, user_id, from_ts, to_ts).orderBy(*feed_order())


def auth_events_page(requests: DataFrame, user_id=None, from_ts=None, to_ts=None,
                     after=None, limit=100) -> DataFrame:
    n = clamp(limit, 1, 1000, 100)
    return keyset_page(auth_events_unordered(requests, user_id, from_ts, to_ts, dedupe=False,
                                             keep_raw_time=True), after, n)


def user_timeline_unordered(requests: DataFrame, messages: DataFrame, subscriptions: DataFrame,
                            user_id: str, from_ts=None, to_ts=None,
                            dedupe: bool = True, keep_raw_time: bool = False) -> DataFrame:
    if user_id is None:
        raise ValueError("user_timeline needs a user_id")
    rng = ts_between("log_timestamp", from_ts, to_ts)
    k = keep_raw_time
    req = request_events(requests.where(rng & (F.col("sess_user_id") == F.lit(user_id))), k)
    msg = message_events(messages.where(rng & (F.col("msg_from_user_id") == F.lit(user_id))), k)
    sub = subscription_events(subscriptions.where(rng & (F.col("user_id") == F.lit(user_id))), k)
    events = (req.withColumn("source", F.lit("request"))
              .unionByName(msg.withColumn("source", F.lit("message")))
              .unionByName(sub.withColumn("source", F.lit("subscription"))))
    return events.dropDuplicates(["source", "event_id"]) if dedupe else events


def user_timeline(requests: DataFrame, messages: DataFrame, subscriptions: DataFrame,
                  user_id: str, from_ts=None, to_ts=None) -> DataFrame:
    """One user's requests, messages and subscription changes, newest first."""
    return user_timeline_unordered(requests, messages, subscriptions, user_id, from_ts, to_ts) \
        .orderBy(*feed_order())


def user_timeline_page(requests: DataFrame, messages: DataFrame, subscriptions: DataFrame,
                       user_id: str, from_ts=None, to_ts=None, after=None,
                       limit=100) -> DataFrame:
    """One keyset page of a user's timeline; limit is clamped to 1..500."""
    n = clamp(limit, 1, 500, 100)
    rows = user_timeline_unordered(requests, messages, subscriptions, user_id, from_ts, to_ts,
                                   dedupe=False, keep_raw_time=True)
    return keyset_page(rows, after, n, dedupe_cols=["source", "event_id"])


__all__ = [
    "EVENT_COLUMNS", "search_events", "search_events_unordered", "event_feed_page",
    "event_by_id", "auth_events", "auth_events_page", "user_timeline", "user_timeline_page",
]
