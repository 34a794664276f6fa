"""Conversations in topics: which message answers which, and numbers that were never logged.

A topic may hold a large share of all messages, and a thread may be of any
length, so neither is ever worked on by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chataudit.operators.periods import with_previous
from chataudit.session import scratch_path
from chataudit.sources.sinks import write_table

#: Message numbers in one block of a topic's history.
NUMBER_BLOCK = 100_000


def answered(head: "str | Column", message_id: "str | Column") -> Column:
    """The earlier message of the topic that a message's header names as ``reply``, written ``:12``; else NULL."""
    reply = F.try_element_at(F.col(head) if isinstance(head, str) else head, F.lit("reply"))
    number = F.when(reply.rlike(r"\A:[0-9]+\z"), F.substring(reply, 2, 1 << 30)).try_cast("bigint")
    return F.when(number.between(1, (F.col(message_id) if isinstance(message_id, str) else message_id) - 1), number)


def message_threads(messages: DataFrame) -> DataFrame:
    """For each created message: ``parent_id`` (what it answers), ``root_id`` (what began its thread) and ``depth``.

    The newest CREATE record of a message decides; of records at the same time, the
    one with the greatest ``log_id``. A thread also begins at a message that was
    answered but never logged.

    Each round doubles the steps that every answer looks back, so a thread of a
    million messages takes twenty rounds. The steps are written after each round.
    """
    created = messages.where(F.col("action") == "CREATE").select(
        F.col("msg_topic").alias("topic_id"), F.col("msg_seq_id").cast("long").alias("message_id"), "log_timestamp", "log_id",
        answered("msg_head", "msg_seq_id").alias("parent_id"))
    created = created.groupBy("topic_id", "message_id").agg(F.max_by("parent_id", F.struct("log_timestamp", "log_id")).alias("parent_id"))
    spark, folder = messages.sparkSession, scratch_path(messages.sparkSession, "threads")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    created = stored(created, "messages")
    steps = created.where("parent_id is not null").select(
        "topic_id", "message_id", F.col("parent_id").alias("root_id"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("ended"))
    round_ = 0
    while not steps.where("not ended").isEmpty():
        further = steps.select("topic_id", F.col("message_id").alias("root_id"), F.col("root_id").alias("_root"),
                               F.col("depth").alias("_depth"), F.col("ended").alias("_ended"))
        moved = steps.where("not ended").join(further, ["topic_id", "root_id"], "left").select(
            "topic_id", "message_id", F.coalesce("_root", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.coalesce("_ended", F.lit(True)).alias("ended"))
        steps = stored(steps.where("ended").unionByName(moved), f"round-{round_}")
        round_ += 1
    return created.join(steps.drop("ended"), ["topic_id", "message_id"], "left").select(
        "topic_id", "message_id", "parent_id", F.coalesce("root_id", "message_id").alias("root_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"))


def missing_messages(messages: DataFrame, subscriptions: DataFrame, block: int = NUMBER_BLOCK) -> DataFrame:
    """Each unbroken run of message numbers that a topic must have given out but that no record has.

    Topics number their messages one by one. The last number is the greatest one
    logged, or read or received by a subscriber. ``lost_after`` and ``lost_before``
    are the times of the messages around the run; the latter is NULL at the end.
    Topics without a logged message give no row.
    """
    logged = messages.groupBy(F.col("msg_topic").alias("topic_id"), F.col("msg_seq_id").cast("long").alias("number")) \
        .agg(F.min("msg_timestamp").alias("at"))
    seen = subscriptions.groupBy(F.col("topic").alias("topic_id")).agg(F.max(F.greatest("read_id", "recv_id")).cast("long").alias("last"))
    # One more row ends each topic whose newest messages are missing.
    ends = messages.groupBy(F.col("msg_topic").alias("topic_id")).agg(F.max("msg_seq_id").alias("newest")).join(seen, "topic_id") \
        .where("last > newest").select("topic_id", (F.col("last") + 1).alias("number"), F.lit(None).cast("long").alias("at"))
    rows = logged.unionByName(ends).withColumn("here", F.struct("number", "at"))
    gaps = with_previous(rows, ["topic_id"], "number", [], "here", "before", block).where("number - before.number > 1")
    return gaps.select("topic_id", (F.col("before.number") + 1).alias("first_id"), (F.col("number") - 1).alias("last_id"),
                       (F.col("number") - F.col("before.number") - 1).alias("messages"),
                       F.col("before.at").alias("lost_after"), F.col("at").alias("lost_before"))
