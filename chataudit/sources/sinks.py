"""Writes: idempotent appends to partitioned tables, and CSV / JSON Lines exports.

Tables are append-only Parquet folders. ``append_new`` makes an append
idempotent: it anti-joins the new rows with the rows already stored under
the same key (restricted to the partitions being written, so only those are
read) and writes only the missing ones. A rerun, or a retry after a stop
part-way through a commit, therefore adds nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str, schema=None) -> "DataFrame | None":
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_new(df: DataFrame, path: str, keys: "list[str]", partition_by: "list[str] | None" = None,
               sort_within: "list[str] | None" = None) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet.

    Returns the rows that were new (a DataFrame over the written data is
    obtained by reading ``path``). ``df`` should be deterministic, since it
    is evaluated for the anti-join and the write.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    new = df
    if existing is not None:
        stored = existing.select(*keys)
        if partition_by:
            # Read only the partitions this batch touches.
            parts = [r for r in df.select(*partition_by).distinct().collect()]
            cond = F.lit(False)
            for r in parts:
                cond = cond | F.expr(" AND ".join(
                    f"`{c}` <=> {_sql_lit(r[c])}" for c in partition_by))
            stored = existing.where(cond).select(*keys)
        new = df.join(stored, on=keys, how="left_anti")
    writer_df = new
    if partition_by and sort_within:
        writer_df = _in_order(writer_df, [*partition_by, *sort_within])
    writer = writer_df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return new


def _in_order(df: DataFrame, columns: "list[str]") -> DataFrame:
    """Sorted ranges of rows, so that several tasks write a large partition, each a part of it in order."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _sql_lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_table(df: DataFrame, path: str, partition_by: "list[str] | None" = None,
                sort_within: "list[str] | None" = None) -> None:
    """Write ``df`` as a new Parquet table at ``path`` (the path must not exist)."""
    out = df
    if partition_by:
        out = _in_order(out, [*partition_by, *(sort_within or [])])
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: Column order of message exports.
EXPORT_COLUMNS = ["message_id", "topic_id", "user_id", "user_name", "timestamp", "content", "is_deleted"]

#: JSON keys of message exports, in column order.
EXPORT_JSON_KEYS = ["messageId", "topicId", "userId", "userName", "timestamp", "content", "isDeleted"]


#: How exports write values: fields with a comma, quote, CR or LF are quoted.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}

#: Bytes of the header that begins each CSV file.
CSV_HEADER_BYTES = len(",".join(EXPORT_COLUMNS)) + 1


def csv_bytes() -> Column:
    """The bytes that a row takes in a file of ``write_csv``."""
    return F.octet_length(F.to_csv(F.struct(*EXPORT_COLUMNS), CSV_OPTIONS)) + 1


def write_csv(rows: DataFrame, path: str, partition_by: "str | None" = None) -> None:
    """Ordered CSV part files with a header; NULL is an empty field.

    With ``partition_by``, each value of that column gets its own folder of files.

    Fields with a comma, quote, CR or LF are quoted with inner quotes
    doubled; nothing is trimmed, so leading spaces and tabs survive.
    """
    folders = [partition_by] if partition_by else []
    (rows.select(*folders, *EXPORT_COLUMNS).write.mode("errorifexists").partitionBy(*folders)
     .options(header=True, **CSV_OPTIONS).csv(path))


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Ordered JSON Lines part files with camelCase keys; NULLs are written as null."""
    renamed = rows.select(*[F.col(c).alias(k) for c, k in zip(EXPORT_COLUMNS, EXPORT_JSON_KEYS)])
    (renamed.write.mode("errorifexists")
     .option("ignoreNullFields", False)
     .json(path))
