"""Keep the classified event table current from the three logs read as streams.

The three streams are projected to event rows and unioned into one
streaming query. Each micro-batch removes repeated rows within itself and
appends only the (source, event_id) pairs not yet stored in the months it
touches, so a row delivered twice, in one batch or two, or a batch replayed
after a restart, yields one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.functions.columns import month_key
from chataudit.operators.events import message_events, request_events, subscription_events
from chataudit.sources.sinks import append_new
from chataudit.streaming.sources import drain, log_stream


def event_stream(requests: DataFrame, messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    parts = [
        request_events(requests).withColumn("source", F.lit("request")),
        message_events(messages).withColumn("source", F.lit("message")),
        subscription_events(subscriptions).withColumn("source", F.lit("subscription")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.withColumn("month", month_key(F.timestamp_millis("timestamp")))


def stream_event_table(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                       files_per_batch: "int | None" = None) -> None:
    """Process all available log files into the event table at ``table_path``."""
    events = event_stream(log_stream(spark, source_folder, "client_req_log", files_per_batch),
                          log_stream(spark, source_folder, "message_log", files_per_batch),
                          log_stream(spark, source_folder, "subscription_log", files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["source", "event_id"])
        append_new(rows, table_path, ["source", "event_id"], partition_by=["month"],
                   sort_within=["timestamp", "event_id"])

    drain(events.writeStream.foreachBatch(write_batch), checkpoint)
