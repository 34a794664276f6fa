"""Jobs on what the logs tell over time: audiences, roles, threads and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chataudit.operators import periods, threads
from chataudit.plans.tables import Tables


def message_audience(spark: SparkSession, folder: str) -> DataFrame:
    """How many users were subscribed to each message's topic when it was posted."""
    t = Tables(spark, folder)
    return periods.message_audience(t.messages, t.subscriptions)


def role_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each account held each role."""
    return periods.role_history(Tables(spark, folder).accounts)


def message_threads(spark: SparkSession, folder: str) -> DataFrame:
    """What each message answers, which message began its thread, and how deep it stands."""
    return threads.message_threads(Tables(spark, folder).messages)


def missing_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of message numbers that must have existed but were never logged."""
    t = Tables(spark, folder)
    return threads.missing_messages(t.messages, t.subscriptions)
