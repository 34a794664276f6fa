"""Keep the four activity rollups current from request and message streams.

Each micro-batch first drops log rows already counted by an earlier batch
(a store of seen log ids, partitioned by month, so only the months in the
batch are read), then writes its partial counts under its ``batch_id``.
Both writes skip rows already present for that batch, so a batch replayed
after a restart writes exactly what the first attempt would have. There is
no watermark: late rows count in their own bucket however late they are.
Final counts are the sum of the partial counts (``merged_rollups``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.functions.columns import month_key, utc_day, utc_hour_start
from chataudit.functions.labels import message_raw_type
from chataudit.sources.sinks import append_new, read_if_exists
from chataudit.streaming.sources import drain, log_stream


def _rollup_rows(batch: DataFrame) -> DataFrame:
    """(rollup, bucket, key) for each new log row of a batch."""
    day = utc_day("log_timestamp").cast("timestamp")
    req = batch.where(F.col("source") == "request")
    msg = batch.where(F.col("source") == "message")
    parts = [
        req.select(F.lit("daily_types").alias("rollup"), day.alias("bucket"), F.col("kind").alias("key")),
        req.where(F.col("user") != "").select(F.lit("daily_users").alias("rollup"), day.alias("bucket"),
                                               F.col("user").alias("key")),
        req.select(F.lit("hourly_load").alias("rollup"), utc_hour_start("log_timestamp").alias("bucket"),
                   F.col("kind").alias("key")),
        msg.select(F.lit("daily_messages").alias("rollup"), day.alias("bucket"), F.col("kind").alias("key")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_row_stream(requests: DataFrame, messages: DataFrame) -> DataFrame:
    req = requests.select(F.lit("request").alias("source"), "log_id", "log_timestamp",
                          F.coalesce("msg_type", F.lit("")).alias("kind"),
                          F.coalesce("sess_user_id", F.lit("")).alias("user"))
    msg = messages.select(F.lit("message").alias("source"), "log_id", "log_timestamp",
                          message_raw_type("action").alias("kind"), F.lit("").alias("user"))
    return req.unionByName(msg).withColumn("month", month_key("log_timestamp"))


def stream_rollups(spark: SparkSession, source_folder: str, store: str, checkpoint: str,
                   files_per_batch: "int | None" = None) -> None:
    """Process all available request and message files into the rollup store."""
    rows = log_row_stream(log_stream(spark, source_folder, "client_req_log", files_per_batch),
                          log_stream(spark, source_folder, "message_log", files_per_batch))
    seen_path, partial_path = f"{store}/seen_ids", f"{store}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["source", "log_id"])
        seen = read_if_exists(spark, seen_path)
        if seen is not None:
            months = [r[0] for r in fresh.select("month").distinct().collect()]
            earlier = seen.where(F.col("month").isin(*months) & (F.col("batch_id") < batch_id)) \
                .select("source", "log_id")
            fresh = fresh.join(earlier, ["source", "log_id"], "left_anti")
        fresh = fresh.persist()
        counts = _rollup_rows(fresh).groupBy("rollup", "bucket", "key").agg(F.count(F.lit(1)).alias("count")) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        append_new(counts, partial_path, ["batch_id", "rollup", "bucket", "key"], partition_by=["batch_id"])
        ids = fresh.select("source", "log_id", "month", F.lit(batch_id).cast("long").alias("batch_id"))
        append_new(ids, seen_path, ["source", "log_id"], partition_by=["month"])
        fresh.unpersist()

    drain(rows.writeStream.foreachBatch(write_batch), checkpoint)


def merged_rollups(spark: SparkSession, store: str) -> DataFrame:
    """Final counts per (rollup, bucket, key): the sum of all stored partial counts."""
    partials = spark.read.parquet(f"{store}/partials")
    return partials.groupBy("rollup", "bucket", "key").agg(F.sum("count").cast("long").alias("count"))
