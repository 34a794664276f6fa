"""Load, event-table and approximate-measure jobs over a folder of raw tables.

Load and event-table jobs write to a fresh folder under the session's
checkpoint folder and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chataudit.operators import approx
from chataudit.operators.events import event_table
from chataudit.plans.tables import Tables
from chataudit.session import scratch_path
from chataudit.sources.load import load_log
from chataudit.sources.sinks import append_new


def _load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    t = Tables(spark, folder)
    target = scratch_path(spark, table)
    load_log(t.raw(table), table, target)
    return spark.read.parquet(target)


def load_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the request log into a month-partitioned table, one row per log_id."""
    return _load(spark, folder, "client_req_log")


def load_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the message log into a month-partitioned table, one row per log_id."""
    return _load(spark, folder, "message_log")


def load_subscription_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the subscription log into a month-partitioned table, one row per log_id."""
    return _load(spark, folder, "subscription_log")


def load_account_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the account log into a month-partitioned table, one row per log_id."""
    return _load(spark, folder, "account_log")


def build_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the classified event table of all three logs, partitioned by month."""
    t = Tables(spark, folder)
    target = scratch_path(spark, "event_table")
    write_event_table(event_table(t.requests, t.messages, t.subscriptions), target)
    return spark.read.parquet(target)


def write_event_table(events: DataFrame, target: str) -> DataFrame:
    """Append events not yet stored (by source and event_id) to the event table."""
    return append_new(events, target, ["source", "event_id"], partition_by=["month"],
                      sort_within=["timestamp", "event_id"])


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per UTC day."""
    return approx.approx_daily_active_users(Tables(spark, folder).requests)


def approx_hourly_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each author's hourly message volume."""
    return approx.approx_hourly_volume_quantiles(Tables(spark, folder).messages)
