"""The canonical event record, built from each log.

Every source maps to the same columns (``EVENT_COLUMNS``) so they can be
unioned into one feed. The functions take raw (default-filled) log
DataFrames and return one row per input row; repeats of a retried insert are
dropped by the caller after filtering, on the narrow event rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chataudit.functions.columns import epoch_ms, is_blank, month_key, null_if_blank
from chataudit.functions.labels import event_label, message_raw_type, subscription_label

EVENT_COLUMNS = [
    "event_id", "event_type", "timestamp", "user_id", "actor_user_id", "topic_id",
    "status", "metadata", "ip", "user_agent", "device_id",
]

def _null_s() -> Column:
    return F.lit(None).cast("string")

#: Request columns kept in an event's metadata, with the key each is stored under.
METADATA_KEYS = (
    ("msg_type", "msg_type"),
    ("sub_topic", "sub_topic"),
    ("get_what", "get_what"),
    ("set_topic", "set_topic"),
    ("del_what", "del_what"),
    ("del_user_id", "del_user_id"),
    ("sess_session_id", "session_id"),
)


#: Name of the raw log time carried along when a caller filters on time later.
RAW_TIME = "_log_timestamp"


def _raw_time(keep: bool) -> list:
    """The raw timestamp column, so later time filters can still reach the scan."""
    return [F.col("log_timestamp").alias(RAW_TIME)] if keep else []


def request_status(auth_level: "str | Column") -> Column:
    """'failure' when the auth level is NULL, '' or '0', else 'success'."""
    a = F.col(auth_level) if isinstance(auth_level, str) else auth_level
    return F.when(a.isNull() | a.isin("", "0"), "failure").otherwise("success")


def request_metadata() -> Column:
    """Map of the non-blank context values of a request, values unchanged."""
    pairs = []
    for column, key in METADATA_KEYS:
        pairs += [F.lit(key), F.col(column)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: ~is_blank(v))


def request_events(requests: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """Requests as canonical events (label, status, metadata, client details)."""
    user = null_if_blank("sess_user_id")
    return requests.select(
        *_raw_time(keep_raw_time),
        F.col("log_id").alias("event_id"),
        event_label("msg_type", "sub_topic", "get_what", "set_topic", "del_what").alias("event_type"),
        epoch_ms("log_timestamp").alias("timestamp"),
        user.alias("user_id"),
        user.alias("actor_user_id"),
        null_if_blank("msg_topic").alias("topic_id"),
        request_status("sess_auth_level").alias("status"),
        request_metadata().alias("metadata"),
        null_if_blank("sess_remote_addr").alias("ip"),
        null_if_blank("sess_user_agent").alias("user_agent"),
        null_if_blank("sess_device_id").alias("device_id"),
    )


def message_events(messages: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """Message records as canonical events: PUB, EDIT or DEL, always successful."""
    raw = message_raw_type("action")
    user = null_if_blank("msg_from_user_id")
    return messages.select(
        *_raw_time(keep_raw_time),
        F.col("log_id").alias("event_id"),
        event_label(raw).alias("event_type"),
        epoch_ms("log_timestamp").alias("timestamp"),
        user.alias("user_id"),
        user.alias("actor_user_id"),
        null_if_blank("msg_topic").alias("topic_id"),
        F.lit("success").alias("status"),
        F.create_map(F.lit("msg_type"), raw).alias("metadata"),
        _null_s().alias("ip"),
        _null_s().alias("user_agent"),
        _null_s().alias("device_id"),
    )


def subscription_events(subscriptions: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """Subscription changes as canonical events (join, role change, leave)."""
    user = null_if_blank("user_id")
    return subscriptions.select(
        *_raw_time(keep_raw_time),
        F.col("log_id").alias("event_id"),
        subscription_label("action").alias("event_type"),
        epoch_ms("log_timestamp").alias("timestamp"),
        user.alias("user_id"),
        user.alias("actor_user_id"),
        null_if_blank("topic").alias("topic_id"),
        F.lit("success").alias("status"),
        F.expr("cast(map() as map<string,string>)").alias("metadata"),
        _null_s().alias("ip"),
        _null_s().alias("user_agent"),
        _null_s().alias("device_id"),
    )


def with_source(events: DataFrame, source: str) -> DataFrame:
    return events.withColumn("source", F.lit(source))


def event_table(requests: DataFrame, messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """All three sources as one event table, one row per (source, event_id), with ``month``."""
    parts = [
        with_source(request_events(requests), "request"),
        with_source(message_events(messages), "message"),
        with_source(subscription_events(subscriptions), "subscription"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    union = union.dropDuplicates(["source", "event_id"])
    return union.withColumn("month", month_key(F.timestamp_millis("timestamp")))
