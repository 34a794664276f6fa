"""Additive rollups of the logs and the analytics read from them.

Each rollup is a table of partial counts keyed by a time bucket and a key.
Counts are additive, so rollups computed on separate batches merge by
summing (``merge_rollup``), which is how streaming keeps them current.
Summaries and time series read the rollups, never the raw logs.
``store_rollups`` keeps the three request rollups as tables that they can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chataudit.config import DAY_MS
from chataudit.functions.columns import empty_if_null, ts_between, utc_day, utc_hour_start
from chataudit.functions.labels import message_raw_type, metric_raw_type, simple_label
from chataudit.sources.sinks import write_table

#: Key columns and count column of each rollup.
ROLLUPS = {
    "daily_types": (("day", "msg_type"), "cnt"),
    "daily_users": (("day", "usr_id"), "event_count"),
    "hourly_load": (("hour_ts", "msg_type"), "event_count"),
    "daily_messages": (("day", "msg_type"), "cnt"),
}


def requests_on_days(requests: DataFrame, from_ts: int, to_ts: int, msg_type: "str | None" = None) -> DataFrame:
    """Requests (of one raw type) on the UTC days that a range touches.

    Rollups of these rows hold every bucket that an analysis of the range
    reads. The filters compare raw columns, so they reach the Parquet scan.
    """
    rows = requests.where(ts_between("log_timestamp", from_ts // DAY_MS * DAY_MS, (to_ts // DAY_MS + 1) * DAY_MS - 1))
    return rows.where(F.col("msg_type") == F.lit(msg_type)) if msg_type else rows


def distinct_requests(requests: DataFrame) -> DataFrame:
    """The narrow request rows the rollups need, one per log_id."""
    return requests.select(
        "log_id", "log_timestamp",
        empty_if_null("msg_type").alias("msg_type"),
        empty_if_null("sess_user_id").alias("sess_user_id"),
    ).dropDuplicates(["log_id"])


def rollup_daily_types(requests: DataFrame, deduped: bool = False) -> DataFrame:
    """Requests per (UTC day, raw msg_type) as ``cnt``."""
    req = requests if deduped else distinct_requests(requests)
    return req.groupBy(utc_day("log_timestamp").alias("day"), "msg_type") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def rollup_daily_users(requests: DataFrame, deduped: bool = False) -> DataFrame:
    """Requests per (UTC day, user) as ``event_count``; the empty user is skipped."""
    req = requests if deduped else distinct_requests(requests)
    req = req.where(F.col("sess_user_id") != "")
    return req.groupBy(utc_day("log_timestamp").alias("day"), F.col("sess_user_id").alias("usr_id")) \
        .agg(F.count(F.lit(1)).alias("event_count"))


def rollup_hourly_load(requests: DataFrame, deduped: bool = False) -> DataFrame:
    """Requests per (UTC hour, raw msg_type) as ``event_count``."""
    req = requests if deduped else distinct_requests(requests)
    return req.groupBy(utc_hour_start("log_timestamp").alias("hour_ts"), "msg_type") \
        .agg(F.count(F.lit(1)).alias("event_count"))


def rollup_daily_messages(messages: DataFrame, deduped: bool = False) -> DataFrame:
    """Message records per (UTC day, PUB/EDIT/DEL) as ``cnt``; NULL authors count."""
    msg = messages.select("log_id", "log_timestamp", "action")
    if not deduped:
        msg = msg.dropDuplicates(["log_id"])
    return msg.groupBy(utc_day("log_timestamp").alias("day"),
                       message_raw_type("action").alias("msg_type")) \
        .agg(F.count(F.lit(1)).alias("cnt"))


def merge_rollup(partials: DataFrame, keys=("day", "msg_type"), count: str = "cnt") -> DataFrame:
    """Final counts: the sum of partial counts per key."""
    return partials.groupBy(*keys).agg(F.sum(count).cast("long").alias(count))


def store_rollups(requests: DataFrame, path: str) -> None:
    """Write the three request rollups as tables below ``path``, which must not exist yet.

    The log is read, and copies of requests removed, once: all three come from
    counts by hour, type and user, which are stored first.
    """
    spark = requests.sparkSession
    write_table(distinct_requests(requests).groupBy(
        utc_hour_start("log_timestamp").alias("hour_ts"), "msg_type", F.col("sess_user_id").alias("usr_id"))
        .agg(F.count(F.lit(1)).alias("n")), f"{path}/request_counts")
    counts = spark.read.parquet(f"{path}/request_counts")
    day, total = utc_day("hour_ts").alias("day"), F.sum("n")
    write_table(counts.groupBy(day, "msg_type").agg(total.alias("cnt")), f"{path}/daily_types")
    write_table(counts.where("usr_id != ''").groupBy(day, "usr_id").agg(total.alias("event_count")), f"{path}/daily_users")
    write_table(counts.groupBy("hour_ts", "msg_type").agg(total.alias("event_count")), f"{path}/hourly_load")


def stored_rollup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A rollup written by ``store_rollups``: daily_types, daily_users or hourly_load."""
    return spark.read.parquet(f"{path}/{name}")


def _check_range(from_ts: int, to_ts: int) -> None:
    if to_ts <= from_ts:
        raise ValueError("to_ts must be after from_ts")


def _day_range(c: str, from_ts: int, to_ts: int):
    """Days from the UTC date of from_ts through that of to_ts, both included."""
    lo = F.date_from_unix_date(F.lit(from_ts // DAY_MS))
    hi = F.date_from_unix_date(F.lit(to_ts // DAY_MS))
    return (F.col(c) >= lo) & (F.col(c) <= hi)


def _hour_range(c: str, from_ts: int, to_ts: int):
    """Hour buckets whose start lies in [from_ts, to_ts], both cut to whole seconds."""
    lo = F.timestamp_seconds(F.lit(from_ts // 1000))
    hi = F.timestamp_seconds(F.lit(to_ts // 1000))
    return (F.col(c) >= lo) & (F.col(c) <= hi)


def events_by_type(daily_types: DataFrame, from_ts: int, to_ts: int) -> DataFrame:
    """Requests per simple label over whole days; raw types sharing a label are summed."""
    _check_range(from_ts, to_ts)
    rows = daily_types.where(_day_range("day", from_ts, to_ts))
    return rows.groupBy(simple_label("msg_type").alias("label")) \
        .agg(F.sum("cnt").cast("long").alias("count"))


def top_users(daily_users: DataFrame, from_ts: int, to_ts: int, k: int = 20) -> DataFrame:
    """The k most active users over whole days, ties by user id; rank 1..k."""
    _check_range(from_ts, to_ts)
    rows = daily_users.where(_day_range("day", from_ts, to_ts))
    totals = rows.groupBy(F.col("usr_id").alias("user_id")) \
        .agg(F.sum("event_count").cast("long").alias("count"))
    top = totals.orderBy(F.col("count").desc(), F.col("user_id").asc()).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    w = Window.orderBy(F.col("count").desc(), F.col("user_id").asc())
    return top.withColumn("rank", F.row_number().over(w))


def activity_by_hour(hourly_load: DataFrame, from_ts: int, to_ts: int) -> DataFrame:
    """Requests per UTC hour of day (0-23) over the counted hour buckets."""
    _check_range(from_ts, to_ts)
    rows = hourly_load.where(_hour_range("hour_ts", from_ts, to_ts))
    hour = (F.pmod(F.floor(F.unix_seconds("hour_ts") / 3600), 24)).cast("int")
    return rows.groupBy(hour.alias("hour")).agg(F.sum("event_count").cast("long").alias("count")) \
        .orderBy("hour")


def analytics_summary(daily_types: DataFrame, daily_users: DataFrame, hourly_load: DataFrame,
                      from_ts: int, to_ts: int, k: int = 20) -> DataFrame:
    """Totals per label, the k most active users and requests per hour of day, as one table."""
    by_type = events_by_type(daily_types, from_ts, to_ts).select(
        F.lit("by_type").alias("section"), F.col("label").alias("name"), F.col("count").alias("value"))
    users = top_users(daily_users, from_ts, to_ts, k).select(
        F.lit("top_users").alias("section"), F.col("user_id").alias("name"), F.col("count").alias("value"))
    hours = activity_by_hour(hourly_load, from_ts, to_ts).select(
        F.lit("by_hour").alias("section"), F.col("hour").cast("string").alias("name"),
        F.col("count").alias("value"))
    return by_type.unionByName(users).unionByName(hours)


def daily_summaries(daily_types: DataFrame, daily_users: DataFrame, hourly_load: DataFrame, k: int = 20) -> DataFrame:
    """The summary of every day that has requests: (day, section, name, value).

    Sections and names are those of ``analytics_summary``. The k most active users
    are picked in each task first, so that no task sorts all users of a day.
    """
    def section(name: str, rows: DataFrame, key, value: str) -> DataFrame:
        return rows.groupBy("day", key.alias("name")).agg(F.sum(value).alias("value")) \
            .select("day", F.lit(name).alias("section"), "name", "value")

    hour = F.pmod(F.floor(F.unix_seconds("hour_ts") / 3600), F.lit(24)).cast("string")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("value"), F.asc("name")))
    users = section("top_users", daily_users, F.col("usr_id"), "event_count").withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")
    return section("by_type", daily_types, simple_label("msg_type"), "cnt").unionByName(users) \
        .unionByName(section("by_hour", hourly_load.withColumn("day", utc_day("hour_ts")), hour, "event_count"))


def timeseries_hourly(hourly_load: DataFrame, metric: str, from_ts: int, to_ts: int,
                      interval: str = "hour") -> DataFrame:
    """``(ts, value)`` per counted hour for one metric, ascending, without gap filling."""
    if interval not in ("hour", "day"):
        raise ValueError(f"unsupported interval: {interval!r}")
    if interval == "day":
        raise ValueError("use timeseries_daily for daily series")
    _check_range(from_ts, to_ts)
    raw = metric_raw_type(metric)
    rows = hourly_load.where(_hour_range("hour_ts", from_ts, to_ts) & (F.col("msg_type") == F.lit(raw)))
    return rows.groupBy(F.unix_millis("hour_ts").alias("ts")) \
        .agg(F.sum("event_count").cast("long").alias("value")).orderBy("ts")


def timeseries_daily(daily_types: DataFrame, metric: str, from_ts: int, to_ts: int,
                     interval: str = "day") -> DataFrame:
    """``(ts, value)`` per day for one metric, ``ts`` the UTC midnight, without gap filling."""
    if interval not in ("hour", "day"):
        raise ValueError(f"unsupported interval: {interval!r}")
    _check_range(from_ts, to_ts)
    raw = metric_raw_type(metric)
    rows = daily_types.where(_day_range("day", from_ts, to_ts) & (F.col("msg_type") == F.lit(raw)))
    ts = (F.unix_date("day").cast("long") * F.lit(DAY_MS))
    return rows.groupBy(ts.alias("ts")).agg(F.sum("cnt").cast("long").alias("value")).orderBy("ts")
