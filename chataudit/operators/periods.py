"""States that last until the next record: topic members over time, and periods in which roles were held.

The history of one key may be long, as that of a busy topic or a service
account. It is therefore cut into blocks of time. Each block is worked on by
itself, and a table with one row for each key and block carries over what held at
the end of the blocks before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chataudit.config import DAY_MS, HOUR_MS

#: Length of the blocks of a topic's history.
TOPIC_BLOCK_MS = HOUR_MS

#: Length of the blocks of one user's history (of one topic, or of one role).
USER_BLOCK_MS = 7 * DAY_MS


def with_previous(rows: DataFrame, keys: "list[str]", at: str, order: "list[str]", value: str, name: str,
                  block: int = USER_BLOCK_MS * 1000) -> DataFrame:
    """Add ``name``: the ``value`` of the row before, by ``at`` (a number) and ``order``, among rows with equal ``keys``.

    It is NULL for the first row of a key. ``value`` must not be NULL.
    """
    blocks = rows.withColumn("_block", F.floor(F.col(at) / F.lit(block)))
    last = blocks.groupBy(*keys, "_block").agg(F.max_by(value, F.struct(at, *order)).alias("_last"))
    carried = last.select(*keys, "_block", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block")).alias("_carried"))
    inside = Window.partitionBy(*keys, "_block").orderBy(at, *order)
    return blocks.join(carried, [*keys, "_block"]) \
        .withColumn(name, F.coalesce(F.lag(value).over(inside), "_carried")).drop("_block", "_carried")


def member_changes(subscriptions: DataFrame) -> DataFrame:
    """``topic``, ``at`` (microseconds) and ``change``: how many members a topic gains or loses at a time.

    A user is a member from a record on that isn't a DELETE until one that is. Of
    records at the same time the one with the greatest ``log_id`` holds. The user
    '' is left out, and copies of a record change nothing.
    """
    records = subscriptions.where(F.col("user_id") != "").select(
        "topic", "user_id", F.unix_micros("log_timestamp").alias("at"), "log_id", (F.col("action") != "DELETE").cast("int").alias("member"))
    states = records.groupBy("topic", "user_id", "at").agg(F.max_by("member", "log_id").alias("member"))
    changes = with_previous(states, ["topic", "user_id"], "at", [], "member", "was") \
        .withColumn("change", F.col("member") - F.coalesce("was", F.lit(0))).where("change != 0")
    return changes.groupBy("topic", "at").agg(F.sum("change").alias("change"))


def message_audience(messages: DataFrame, subscriptions: DataFrame, block_ms: int = TOPIC_BLOCK_MS) -> DataFrame:
    """For each posted message, how many users were subscribed to its topic at that time (``members``).

    Changes at the very time of the message count. Texts and access modes play no part.
    """
    posts = messages.where(F.col("action") == "CREATE").select(
        F.col("msg_topic").alias("topic"), F.unix_micros("log_timestamp").alias("at"), "log_id", "msg_seq_id").dropDuplicates(["log_id"])
    changes = member_changes(subscriptions).withColumns({"log_id": F.lit(None).cast("string"), "msg_seq_id": F.lit(None).cast("int")})
    rows = posts.withColumn("change", F.lit(0).cast("long")).unionByName(changes) \
        .withColumn("_block", F.floor(F.col("at") / F.lit(block_ms * 1000)))
    earlier = Window.partitionBy("topic").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("topic", "_block").agg(F.sum("change").alias("_sum")) \
        .select("topic", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    # Rows at the same time are peers, so each message sees all changes of its time.
    so_far = Window.partitionBy("topic", "_block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.join(carried, ["topic", "_block"]).withColumn("members", F.col("_before") + F.sum("change").over(so_far))
    return counted.where("log_id is not null").select(
        "log_id", F.col("topic").alias("topic_id"), F.col("msg_seq_id").cast("long").alias("message_id"),
        F.floor(F.col("at") / 1000).alias("timestamp"), "members")


def held_roles(action: "str | Column" = "action", tags: "str | Column" = "tags") -> Column:
    """The different role tags that an account record sets; a DELETE sets none."""
    tags = F.coalesce(F.col(tags) if isinstance(tags, str) else tags, F.array().cast("array<string>"))
    roles = F.array_distinct(F.filter(tags, lambda x: F.coalesce(x.startswith("role:"), F.lit(False))))
    action = F.col(action) if isinstance(action, str) else action
    return F.when(action == "DELETE", F.array().cast("array<string>")).otherwise(roles)


def role_history(accounts: DataFrame) -> DataFrame:
    """One row for each unbroken period in which a user held a role; ``to_ts`` is NULL while it lasts.

    A record sets all of a user's roles until the next one. Of a user's records at
    the same time the one with the greatest ``log_id`` holds. A role that is lost
    and regained gives two periods. The user '' is left out.
    """
    records = accounts.where(F.col("user_id") != "").select(
        "user_id", F.unix_micros("log_timestamp").alias("at"), "log_id", held_roles().alias("roles"))
    sets = records.groupBy("user_id", "at").agg(F.max_by("roles", "log_id").alias("roles"))
    changed = with_previous(sets, ["user_id"], "at", [], "roles", "had") \
        .withColumn("had", F.coalesce("had", F.array().cast("array<string>")))
    marked = lambda roles, held: F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit(held).alias("held")))
    marks = changed.select("user_id", "at", F.explode(F.concat(
        marked(F.array_except("roles", "had"), True), marked(F.array_except("had", "roles"), False))).alias("m")) \
        .select("user_id", "at", "m.role", "m.held", (-F.col("at")).alias("back"))
    # Gains and losses of a role take turns: read backwards, the one before a gain is its loss.
    periods = with_previous(marks, ["user_id", "role"], "back", [], "at", "end")
    millis = lambda c: F.floor(F.col(c) / 1000)
    return periods.where("held").select("user_id", "role", millis("at").alias("from_ts"), millis("end").alias("to_ts"))
