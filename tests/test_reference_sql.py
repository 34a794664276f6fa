"""Rollup, analytics, label and name jobs agree with their reference SQL run in DuckDB."""

import glob
import os

import duckdb
import pytest

from chataudit.plans import analytics, feed, reports
from chataudit.plans.analytics_sql import ANALYTICS_SQL

JOBS = {**{n: getattr(analytics, n) for n in ("rollup_daily_types", "rollup_daily_users", "rollup_daily_messages",
                                              "merge_rollup", "events_by_type", "top_users", "activity_by_hour",
                                              "timeseries_hourly", "timeseries_daily")},
        "classify_simple": feed.classify_simple, "count_messages": reports.count_messages,
        "latest_account_names": reports.latest_account_names,
        "filter_messages": reports.filter_messages, "select_for_export": reports.select_for_export,
        "latest_messages": reports.latest_messages, "retention_report": reports.retention_report}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    # A non-UTC zone: the statements must not depend on it.
    con.execute("SET TimeZone='America/New_York'")
    for f in glob.glob(os.path.join(sf001, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name", sorted(ANALYTICS_SQL))
def test_job_matches_sql(spark, sf001, duck, name):
    expected = duck.execute(ANALYTICS_SQL[name]).df()
    cols = list(expected.columns)
    got = JOBS[name](spark, sf001).toPandas()[cols]
    assert _rows(got, cols) == _rows(expected, cols)


def _value(text: str) -> str:
    """Render a cell so nullable integers and NULLs look the same from both engines."""
    if text in ("nan", "NaN", "<NA>", "None", "NaT"):
        return "NULL"
    if text.endswith(".0") and text[:-2].lstrip("-").isdigit():
        return text[:-2]
    return text


def _rows(df, cols):
    return sorted(tuple(_value(v) for v in row) for row in df[cols].astype(str).itertuples(index=False))
