"""Client session summaries and their keyset pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.functions.columns import empty_if_null, epoch_ms, ts_between
from chataudit.operators.paging import after_position, clamp, with_has_more


def session_summaries(requests: DataFrame, user_id=None, from_ts=None, to_ts=None) -> DataFrame:
    """One row per non-empty session id: user, first and last time, duration, count, addresses.

    Filters apply before grouping. Copies of a request are removed on the
    narrow (session, log_id, ...) rows before the per-session aggregate,
    which combines partially on the map side, so a very busy session does
    not gather its rows in one task.
    """
    req = requests.where(ts_between("log_timestamp", from_ts, to_ts))
    if user_id is not None:
        req = req.where(F.col("sess_user_id") == F.lit(user_id))
    req = req.select(
        empty_if_null("sess_session_id").alias("session_id"),
        empty_if_null("sess_user_id").alias("user"),
        empty_if_null("sess_remote_addr").alias("ip"),
        epoch_ms("log_timestamp").alias("ts"),
        "log_id",
    ).where(F.col("session_id") != "")
    req = req.dropDuplicates(["log_id"])
    agg = req.groupBy("session_id").agg(
        F.min(F.when(F.col("user") != "", F.col("user"))).alias("user_id"),
        F.min("ts").alias("first_event_at"),
        F.max("ts").alias("last_event_at"),
        F.count(F.lit(1)).alias("event_count"),
        F.sort_array(F.collect_set("ip")).alias("ip_addresses"),
    )
    return agg.select(
        "session_id", "user_id", "first_event_at", "last_event_at",
        (F.floor(F.col("last_event_at") / 1000) - F.floor(F.col("first_event_at") / 1000))
        .cast("long").alias("duration_seconds"),
        "event_count", "ip_addresses",
    )


def session_page(requests: DataFrame, user_id=None, from_ts=None, to_ts=None, after=None,
                 limit=50) -> DataFrame:
    """Sessions by latest activity, one page after ``after = (last_event_at, session_id)``.

    Limit is clamped to 1..500; the position applies after grouping. Sessions
    are unique, so one top-k over them gives the page.
    """
    n = clamp(limit, 1, 500, 50)
    position = ("last_event_at", "session_id")
    summaries = session_summaries(requests, user_id, from_ts, to_ts).where(after_position(*position, after))
    head = summaries.orderBy(*[F.col(c).desc() for c in position]).limit(n + 1)
    return with_has_more(head, n, *position)
