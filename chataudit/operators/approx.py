"""Approximate measures for dashboards over very large logs.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna quantile
summaries) that combine partially per task, so no group's rows are ever
gathered in one place, and their memory per group is fixed by the accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.functions.columns import utc_day, utc_hour_start

#: Relative standard deviation of the distinct-user sketch (0.01 keeps 5% at five sigma).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-empty users per UTC day (copies do not change it)."""
    active = requests.where(F.col("sess_user_id").isNotNull() & (F.col("sess_user_id") != ""))
    return active.groupBy(utc_day("log_timestamp").alias("day")).agg(
        F.approx_count_distinct("sess_user_id", rsd).cast("double").alias("active_users"))


def approx_hourly_volume_quantiles(messages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per author: active hours, and approximate median and 90th percentile of hourly records."""
    rows = messages.where(F.col("msg_from_user_id").isNotNull()) \
        .select("log_id", "msg_from_user_id", "log_timestamp").dropDuplicates(["log_id"])
    hourly = rows.groupBy(F.col("msg_from_user_id").alias("user_id"),
                          utc_hour_start("log_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("c"))
    q = hourly.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_hours"),
        F.percentile_approx("c", [0.5, 0.9], accuracy).alias("q"))
    return q.select("user_id", "active_hours", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"))
