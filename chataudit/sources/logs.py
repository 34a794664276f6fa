"""Typed reads of the log tables, with defaults filled in.

``read_table`` reads one table with its declared schema; ``with_defaults``
turns absent values into the empty string, array or map the service stores.
Rows repeated by a retried insert share a ``log_id`` and are otherwise equal,
so operators filter and project first and drop repeats afterwards, on the
narrowest possible rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.functions.columns import empty_if_null
from chataudit.sources.schemas import EMPTY_COLLECTIONS, REQUEST_DEFAULT_EMPTY, SCHEMAS
from chataudit.session import table_path


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``table`` from ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_from(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema, defaults filled."""
    return with_defaults(read_table(spark, table_path(folder, table), table), table)


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Replace NULL by the stored default ('' for strings, empty arrays and maps).

    Columns the ingestor never leaves NULL are kept as they are, so filters on
    them still reach the Parquet scan.
    """
    replace = {}
    if table == "client_req_log":
        for c in REQUEST_DEFAULT_EMPTY:
            if c not in ("sess_user_id", "sess_remote_addr", "msg_type"):
                replace[c] = empty_if_null(c)
    for c in EMPTY_COLLECTIONS.get(table, ()):
        dtype = df.schema[c].dataType.simpleString()
        replace[c] = F.coalesce(F.col(c), F.expr(f"cast({'array()' if dtype.startswith('array') else 'map()'} as {dtype})"))
    if not replace:
        return df
    return df.withColumns(replace)


def distinct_logs(df: DataFrame, key: str = "log_id") -> DataFrame:
    """One row per ``key``; repeats of a retried insert are identical copies."""
    return df.dropDuplicates([key])
