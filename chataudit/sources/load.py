"""Load jobs: raw log files into month-partitioned, de-duplicated tables.

A load reads the raw files with the declared schema, fills the stored
defaults, keeps one row per ``log_id`` and appends to the target table
partitioned by ``month`` (yyyyMM of the UTC time) and sorted within each
month by the log's sort key, so later time filters prune row groups.
Loads are idempotent: rows whose ``log_id`` is already stored in the same
month are skipped, so a rerun or a restart after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.functions.columns import empty_if_null, month_key
from chataudit.sources.logs import with_defaults
from chataudit.sources.schemas import REQUEST_DEFAULT_EMPTY, SORT_KEYS
from chataudit.sources.sinks import append_new


def prepare_log(raw: DataFrame, table: str) -> DataFrame:
    """Defaults filled, times cut to milliseconds, one row per log_id, with ``month``."""
    df = with_defaults(raw, table)
    if table == "client_req_log":
        df = df.withColumns({c: empty_if_null(c) for c in REQUEST_DEFAULT_EMPTY})
    df = df.withColumn("log_timestamp", F.timestamp_millis(F.unix_millis("log_timestamp")))
    df = df.dropDuplicates(["log_id"])
    return df.withColumn("month", month_key("log_timestamp"))


def load_log(raw: DataFrame, table: str, target_path: str) -> DataFrame:
    """Append the raw rows not yet stored to the table at ``target_path``; returns them."""
    rows = prepare_log(raw, table)
    return append_new(rows, target_path, ["log_id"], partition_by=["month"],
                      sort_within=list(SORT_KEYS[table]))
