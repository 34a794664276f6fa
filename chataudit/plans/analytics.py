"""Session, rollup and analytics jobs over a folder of log tables.

Rollup jobs write their rollup table under the session's checkpoint folder
(a fresh folder per run) and return it as read back. Analytics jobs answer from
the rollups of ``store_rollups`` when given their folder, else from the days of
the log that they ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.config import DEFAULT_FROM_MS, DEFAULT_TO_MS
from chataudit.functions.labels import metric_raw_type
from chataudit.operators import rollups as ru
from chataudit.operators import sessions as se
from chataudit.plans.tables import Tables
from chataudit.session import scratch_path
from chataudit.sources.sinks import write_table

#: Number of batches the partial daily-type counts are split into.
PARTIAL_BATCHES = 16


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Every client session: user, first and last time, duration, count and addresses."""
    return se.session_summaries(Tables(spark, folder).requests)


def session_page(spark: SparkSession, folder: str) -> DataFrame:
    """The first page (50 sessions) of sessions by latest activity."""
    return se.session_page(Tables(spark, folder).requests)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def rollup_daily_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return requests per (UTC day, raw msg_type)."""
    return _written(spark, ru.rollup_daily_types(Tables(spark, folder).requests), "rollup_daily_types")


def rollup_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return requests per (UTC day, user)."""
    return _written(spark, ru.rollup_daily_users(Tables(spark, folder).requests), "rollup_daily_users")


def rollup_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return requests per (UTC hour, raw msg_type)."""
    return _written(spark, ru.rollup_hourly_load(Tables(spark, folder).requests), "rollup_hourly_load")


def rollup_daily_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return message records per (UTC day, PUB/EDIT/DEL)."""
    return _written(spark, ru.rollup_daily_messages(Tables(spark, folder).messages),
                    "rollup_daily_messages")


def partial_daily_types(requests: DataFrame, batches: int = PARTIAL_BATCHES) -> DataFrame:
    """Daily-type counts computed per batch, the requests split by a hash of log_id."""
    req = ru.distinct_requests(requests).withColumn(
        "batch", F.pmod(F.xxhash64("log_id"), F.lit(batches)))
    return req.groupBy("batch", ru.utc_day("log_timestamp").alias("day"), "msg_type") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def merge_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Partial daily-type counts of 16 batches, stored together and merged to final counts."""
    partials = _written(spark, partial_daily_types(Tables(spark, folder).requests), "partial_daily_types")
    return ru.merge_rollup(partials, ("day", "msg_type"), "cnt")


def store_rollups(spark: SparkSession, folder: str, store: "str | None" = None) -> str:
    """Write the request rollups below ``store``, by default a fresh folder, and return it.

    The analytics jobs answer from such a store when they are given it.
    """
    store = store or scratch_path(spark, "rollups")
    ru.store_rollups(Tables(spark, folder).requests, store)
    return store


def daily_summaries(spark: SparkSession, folder: str, store: "str | None" = None) -> DataFrame:
    """The summary of every single day, answered from stored rollups (written first, unless given)."""
    store = store or store_rollups(spark, folder)
    return ru.daily_summaries(*[ru.stored_rollup(spark, store, name) for name in ("daily_types", "daily_users", "hourly_load")])


#: The builder of each request rollup.
BUILDERS = {"daily_types": ru.rollup_daily_types, "daily_users": ru.rollup_daily_users, "hourly_load": ru.rollup_hourly_load}


def _rollup(spark: SparkSession, folder: str, name: str, store: "str | None", from_ts: int, to_ts: int,
            metric: "str | None" = None) -> DataFrame:
    """A request rollup from the store, or else built from the days (and of the metric) that an analysis reads."""
    if store is not None:
        return ru.stored_rollup(spark, store, name)
    raw_type = metric_raw_type(metric) if metric is not None else None
    return BUILDERS[name](ru.requests_on_days(Tables(spark, folder).requests, from_ts, to_ts, raw_type))


def events_by_type(spark: SparkSession, folder: str, from_ts: int = DEFAULT_FROM_MS,
                   to_ts: int = DEFAULT_TO_MS, store: "str | None" = None) -> DataFrame:
    """Requests per simple label over the default two months."""
    return ru.events_by_type(_rollup(spark, folder, "daily_types", store, from_ts, to_ts), from_ts, to_ts)


def top_users(spark: SparkSession, folder: str, from_ts: int = DEFAULT_FROM_MS,
              to_ts: int = DEFAULT_TO_MS, k: int = 20, store: "str | None" = None) -> DataFrame:
    """The 20 most active users over the default two months."""
    return ru.top_users(_rollup(spark, folder, "daily_users", store, from_ts, to_ts), from_ts, to_ts, k)


def activity_by_hour(spark: SparkSession, folder: str, from_ts: int = DEFAULT_FROM_MS,
                     to_ts: int = DEFAULT_TO_MS, store: "str | None" = None) -> DataFrame:
    """Requests per UTC hour of day over the default two months."""
    return ru.activity_by_hour(_rollup(spark, folder, "hourly_load", store, from_ts, to_ts), from_ts, to_ts)


def analytics_summary(spark: SparkSession, folder: str, from_ts: int = DEFAULT_FROM_MS,
                      to_ts: int = DEFAULT_TO_MS, store: "str | None" = None) -> DataFrame:
    """The summary: totals per label, top 20 users and requests per hour of day."""
    if store is not None:
        rollups = [ru.stored_rollup(spark, store, name) for name in BUILDERS]
    else:
        req = ru.distinct_requests(ru.requests_on_days(Tables(spark, folder).requests, from_ts, to_ts))
        rollups = [build(req, deduped=True) for build in BUILDERS.values()]
    return ru.analytics_summary(*rollups, from_ts, to_ts)


def timeseries_hourly(spark: SparkSession, folder: str, metric: str = "auth.login", from_ts: int = DEFAULT_FROM_MS,
                      to_ts: int = DEFAULT_TO_MS, store: "str | None" = None) -> DataFrame:
    """Hourly logins over the default two months."""
    return ru.timeseries_hourly(_rollup(spark, folder, "hourly_load", store, from_ts, to_ts, metric), metric, from_ts, to_ts)


def timeseries_daily(spark: SparkSession, folder: str, metric: str = "message.create", from_ts: int = DEFAULT_FROM_MS,
                     to_ts: int = DEFAULT_TO_MS, store: "str | None" = None) -> DataFrame:
    """Daily posts over the default two months."""
    return ru.timeseries_daily(_rollup(spark, folder, "daily_types", store, from_ts, to_ts, metric), metric, from_ts, to_ts)
