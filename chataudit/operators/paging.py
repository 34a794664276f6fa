"""Ordered top-k and keyset pages over feeds that may hold repeated rows.

A page is the first ``limit`` rows after a position in the order
(timestamp desc, id desc), plus a ``has_more`` flag. Feeds read straight
from the logs may contain copies of a row (retried inserts) that share the
id, so the first ``n`` *distinct* rows are needed. Rather than shuffling the
whole filtered feed to remove copies, ``first_distinct`` finds a cut-off with a
top-k scan in each task (no shuffle, only the ordering columns), and then removes
copies among the few rows above the cut-off.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clamp(limit: "int | None", low: int, high: int, default: int) -> int:
    value = default if limit is None else int(limit)
    return max(low, min(value, high))


#: Raw timestamp column carried by feeds so position filters reach the Parquet scan.
RAW_TIME = "_log_timestamp"


def _raw_bound(df: DataFrame, op: str, millis: int) -> Column:
    """A coarse, pushable bound on the raw time column when the feed carries it."""
    if RAW_TIME not in df.columns:
        return F.lit(True)
    c = F.col(RAW_TIME)
    if op == "lt":
        return c < F.timestamp_millis(F.lit(int(millis) + 1))
    return c >= F.timestamp_millis(F.lit(int(millis)))


def after_position(ts_col: str, id_col: str, after: "tuple | None", df: "DataFrame | None" = None) -> Column:
    """Rows strictly after ``after = (ts, id)`` in (ts desc, id desc) order."""
    if after is None:
        return F.lit(True)
    t, i = after
    ts, ident = F.col(ts_col), F.col(id_col)
    exact = (ts < F.lit(int(t))) | ((ts == F.lit(int(t))) & (ident < F.lit(str(i))))
    return exact if df is None else _raw_bound(df, "lt", t) & exact


def at_or_before(ts_col: str, id_col: str, cut: tuple, df: "DataFrame | None" = None) -> Column:
    """Rows at or before position ``cut`` in (ts desc, id desc) order."""
    t, i = cut
    ts, ident = F.col(ts_col), F.col(id_col)
    exact = (ts > F.lit(t)) | ((ts == F.lit(t)) & (ident >= F.lit(i)))
    return exact if df is None else _raw_bound(df, "ge", t) & exact


def newest_distinct(keys: DataFrame, n: int, newest: "list[str]") -> DataFrame:
    """The first ``n`` different rows of each task, by the columns ``newest`` descending."""
    def run(batches):
        best = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if best is None else pa.concat_tables([best, rows])
            best = rows.group_by(rows.column_names).aggregate([]).sort_by([(c, "descending") for c in newest]).slice(0, n)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return keys.mapInArrow(run, keys.schema)


def first_distinct(df: DataFrame, n: int, ts_col: str = "timestamp", id_col: str = "event_id",
                   dedupe_cols: "list[str] | None" = None) -> DataFrame:
    """The first ``n`` rows of ``df`` by (ts desc, id desc), copies counted once.

    At most 2 * ``n`` rows of the ordering columns reach the Spark driver. A few copies
    fit into the first scan; if there are more of them, a second one drops copies
    within each task, however many a row has.
    """
    order = [F.col(ts_col).desc(), F.col(id_col).desc()]
    keys = df.select(ts_col, id_col, *(c for c in (dedupe_cols or []) if c not in (ts_col, id_col)))
    head = keys.orderBy(*order).limit(2 * n).collect()
    if len(head) == 2 * n and len(set(head)) < n:
        head = newest_distinct(keys, n, [ts_col, id_col]).distinct().orderBy(*order).limit(n).collect()
    if not head:
        return df.limit(0)
    cut = (head[-1][ts_col], head[-1][id_col])
    top = df.where(at_or_before(ts_col, id_col, cut, df))
    top = top.dropDuplicates(dedupe_cols or [id_col])
    if RAW_TIME in top.columns:
        top = top.drop(RAW_TIME)
    return top.orderBy(*order).limit(n)


def keyset_page(df: DataFrame, after: "tuple | None", limit: int,
                ts_col: str = "timestamp", id_col: str = "event_id",
                dedupe_cols: "list[str] | None" = None) -> DataFrame:
    """One page after ``after`` with ``has_more`` on every row.

    Reads ``limit + 1`` rows: the extra row only decides ``has_more``.
    """
    rows = df.where(after_position(ts_col, id_col, after, df))
    return with_has_more(first_distinct(rows, limit + 1, ts_col, id_col, dedupe_cols), limit, ts_col, id_col)


def with_has_more(head: DataFrame, limit: int, ts_col: str, id_col: str) -> DataFrame:
    """The first ``limit`` of at most ``limit + 1`` rows; ``has_more`` tells whether there was another."""
    # So few rows make an unpartitioned window cheap here.
    w = Window.orderBy(F.col(ts_col).desc(), F.col(id_col).desc())
    ranked = head.withColumn("_rn", F.row_number().over(w))
    ranked = ranked.withColumn("has_more", F.max("_rn").over(Window.partitionBy()) > F.lit(limit))
    return ranked.where(F.col("_rn") <= limit).drop("_rn")
