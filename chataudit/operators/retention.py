"""Retention: how many rows of each table are past it, and copies of the tables without them.

The tables given are never changed. Policies are a small configuration table (one row per
table), so they are collected once and each table is counted with its own
cut-off in a single global aggregate: one scan of the time column, no
shuffle of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.config import DAY_MS, DEFAULT_AS_OF_MS
from chataudit.functions.columns import month_key, ts_lit
from chataudit.session import table_path
from chataudit.sources.sinks import write_table

#: Time column of each table that retention applies to.
TIME_COLUMNS = {
    "client_req_log": "log_timestamp",
    "message_log": "log_timestamp",
    "subscription_log": "log_timestamp",
    "account_log": "log_timestamp",
    "incident_log": "detected_at",
    "export_job_log": "created_at",
}


def policy_days(policies: DataFrame) -> "dict[str, int | None]":
    """The days of retention of each log that has a policy, None for no limit."""
    rows = policies.where(F.col("table_name").isin(*TIME_COLUMNS)).select("table_name", "retention_days").distinct().collect()
    return {r["table_name"]: r["retention_days"] for r in rows}


def enforce_retention(policies: DataFrame, tables: "dict[str, DataFrame]", target: str, as_of: int) -> DataFrame:
    """Write each table that has a policy to ``<target>/<table>.parquet`` without its expired rows.

    A row is expired when its time lies more than the policy's days before
    ``as_of``; rows without a time stay. Returns ``kept_rows`` and ``removed_rows``
    for each table and month. Rows are neither shuffled nor changed, and the
    counts read the time column alone.
    """
    counts = policies.sparkSession.createDataFrame([], "table_name string, month int, kept_rows long, removed_rows long")
    for name, days in policy_days(policies).items():
        if name not in tables:
            continue
        time = F.col(TIME_COLUMNS[name])
        keep = F.lit(True) if days is None else time.isNull() | (time >= ts_lit(as_of - days * DAY_MS))
        write_table(tables[name].where(keep), table_path(target, name))
        counts = counts.unionByName(tables[name].groupBy(month_key(time).alias("month")).agg(
            F.count_if(keep).alias("kept_rows"), F.count_if(~keep).alias("removed_rows")).withColumn("table_name", F.lit(name)))
    return counts


def retention_report(policies: DataFrame, tables: "dict[str, DataFrame]",
                     as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Per policy row: row_count and expired_rows of its table as stored, or NULLs
    when the table is not given."""
    spark: SparkSession = policies.sparkSession
    days = {r["table_name"]: r["retention_days"]
            for r in policies.where(F.col("table_name").isin(*tables)).select("table_name", "retention_days").distinct().collect()}
    counts = []
    for name, df in tables.items():
        if name not in days:
            continue
        ts = F.col(TIME_COLUMNS[name])
        d = days[name]
        expired = F.count_if(ts < ts_lit(as_of - int(d) * DAY_MS)) if d is not None else F.lit(0)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                             expired.cast("long").alias("expired_rows"))
                      .withColumn("_table", F.lit(name)))
    if counts:
        measured = counts[0]
        for c in counts[1:]:
            measured = measured.unionByName(c)
    else:
        measured = spark.createDataFrame([], "row_count long, expired_rows long, _table string")
    out = policies.join(F.broadcast(measured), policies["table_name"] == measured["_table"], "left")
    return out.select("table_name", "database", "engine", "ttl_expression", "retention_days",
                      F.col("row_count").cast("long"), F.col("expired_rows").cast("long"))
