"""Streaming jobs equal their batch results however the input is split, across restarts."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from builders import  table
from chataudit.operators import rollups as ru
from chataudit.operators.events import event_table
from chataudit.plans.tables import Tables
from chataudit.streaming import event_table as se
from chataudit.streaming import rollups as sr

TABLES = ("client_req_log", "message_log", "subscription_log", "account_log")


def split_input(spark, src, dst, parts=3):
    """Write each log as several files, the last one repeating some rows of the first."""
    t = Tables(spark, src)
    for name in TABLES:
        df = t.raw(name).withColumn("_p", F.pmod(F.xxhash64("log_id"), F.lit(parts)))
        for i in range(parts):
            df.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(dst, f"stage{i}", name))
        df.where(F.col("_p") == 0).drop("_p").limit(20).coalesce(1) \
            .write.parquet(os.path.join(dst, f"stage{parts}", name))


def feed(dst, name, stages, into):
    """Move staged files into the watched folder, as an ingestor would deliver them."""
    os.makedirs(into, exist_ok=True)
    for i in stages:
        folder = os.path.join(dst, f"stage{i}", name)
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(into, f"{name}-{i}-{f}"))


def test_rollups_and_event_table_survive_restart(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    split_input(spark, src, os.path.join(scratch, "staged"))
    watched = os.path.join(scratch, "watched")
    for name in TABLES:
        feed(os.path.join(scratch, "staged"), name, [0, 1], watched)
    store, ckpt = os.path.join(scratch, "rollups"), os.path.join(scratch, "ckpt_r")
    table_path, ckpt_e = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt_e")
    sr.stream_rollups(spark, watched, store, ckpt, files_per_batch=1)
    se.stream_event_table(spark, watched, table_path, ckpt_e, files_per_batch=1)
    for name in TABLES:
        feed(os.path.join(scratch, "staged"), name, [2, 3], watched)
    sr.stream_rollups(spark, watched, store, ckpt, files_per_batch=1)
    se.stream_event_table(spark, watched, table_path, ckpt_e, files_per_batch=1)

    t = Tables(spark, src)
    day = F.col("day").cast("timestamp")
    expected = (ru.rollup_daily_types(t.requests).select(F.lit("daily_types").alias("rollup"), day.alias("bucket"),
                                                          F.col("msg_type").alias("key"), F.col("cnt").alias("count"))
                .unionByName(ru.rollup_daily_users(t.requests).select(
                    F.lit("daily_users").alias("rollup"), day.alias("bucket"), F.col("usr_id").alias("key"),
                    F.col("event_count").alias("count")))
                .unionByName(ru.rollup_hourly_load(t.requests).select(
                    F.lit("hourly_load").alias("rollup"), F.col("hour_ts").alias("bucket"),
                    F.col("msg_type").alias("key"), F.col("event_count").alias("count")))
                .unionByName(ru.rollup_daily_messages(t.messages).select(
                    F.lit("daily_messages").alias("rollup"), day.alias("bucket"), F.col("msg_type").alias("key"),
                    F.col("cnt").alias("count"))))
    got = sorted(tuple(r) for r in sr.merged_rollups(spark, store).collect())
    assert got == sorted(tuple(r) for r in expected.collect())

    events = spark.read.parquet(table_path)
    assert events.count() == events.select("source", "event_id").distinct().count()
    batch = event_table(t.requests, t.messages, t.subscriptions)
    key = lambda df: sorted((r.source, r.event_id, r.event_type, r.timestamp) for r in
                            df.select("source", "event_id", "event_type", "timestamp").collect())
    assert key(events) == key(batch)
