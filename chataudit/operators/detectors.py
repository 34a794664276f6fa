"""Security detection rules, evaluated at every point of a schedule.

Each rule returns one row per (as_of, subject) that fires, with the measure
it reports. Inputs are default-filled logs; copies of a log row are counted
once (distinct counts are unaffected by copies, plain counts remove them on
the narrow rows first). See ``chataudit.operators.sliding`` for how windows
are evaluated without re-reading rows per ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chataudit.config import DEFAULT_GRID, DEFAULT_RULES, HOUR_MS, Grid, RuleConfig
from chataudit.functions.columns import ceil_to, floor_to
from chataudit.operators import sliding as sl



def _t(c: str = "log_timestamp"):
    return F.unix_millis(F.col(c))


def failed_logins(requests: DataFrame) -> DataFrame:
    """LOGIN requests with auth level '0' by a non-empty user."""
    return requests.where(
        (F.col("msg_type") == "LOGIN") & (F.col("sess_auth_level") == "0") & (F.col("sess_user_id") != ""))


def _upto(df: DataFrame, grid: Grid, c: str = "log_timestamp") -> DataFrame:
    """Rows no later than the last as_of (later rows never count)."""
    return df.where(F.col(c) < F.timestamp_millis(F.lit(grid.last + 1)))


def detect_password_spraying(requests: DataFrame, grid: Grid = DEFAULT_GRID,
                             rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Addresses with many distinct users failing to log in (the address is ``user_id``)."""
    rows = _upto(failed_logins(requests), grid).select(
        F.col("sess_remote_addr").alias("user_id"), F.col("sess_user_id").alias("v"), _t().alias("t"))
    out = sl.window_distinct_counts(rows, ["user_id"], "v", F.col("t"), rules.spraying_window_ms, grid,
                                    rules.spraying_min_users)
    return out.select("as_of", "user_id", F.col("n").alias("ip_attempt_count"))


def detect_credential_stuffing(requests: DataFrame, grid: Grid = DEFAULT_GRID,
                               rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Users failing to log in from many distinct non-empty addresses."""
    rows = _upto(failed_logins(requests), grid).where(F.col("sess_remote_addr") != "").select(
        F.col("sess_user_id").alias("user_id"), F.col("sess_remote_addr").alias("v"), _t().alias("t"))
    out = sl.window_distinct_counts(rows, ["user_id"], "v", F.col("t"), rules.stuffing_window_ms, grid,
                                    rules.stuffing_min_ips)
    return out.select("as_of", "user_id", F.col("n").alias("user_attempt_count"))


def detect_concurrent_sessions(requests: DataFrame, grid: Grid = DEFAULT_GRID,
                               rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Users active from several distinct addresses; any request type counts."""
    rows = _upto(requests, grid).where((F.col("sess_user_id") != "") & (F.col("sess_remote_addr") != "")) \
        .select(F.col("sess_user_id").alias("user_id"), F.col("sess_remote_addr").alias("v"), _t().alias("t"))
    out = sl.window_distinct_counts(rows, ["user_id"], "v", F.col("t"), rules.concurrent_window_ms, grid,
                                    rules.concurrent_min_ips)
    return out.select("as_of", "user_id", F.col("n").alias("unique_ips"))


def detect_topic_enumeration(subscriptions: DataFrame, grid: Grid = DEFAULT_GRID,
                             rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Users subscribing (CREATE) to many distinct topics."""
    rows = _upto(subscriptions, grid).where((F.col("action") == "CREATE") & (F.col("user_id") != "")) \
        .select("user_id", F.col("topic").alias("v"), _t().alias("t"))
    out = sl.window_distinct_counts(rows, ["user_id"], "v", F.col("t"), rules.enumeration_window_ms, grid,
                                    rules.enumeration_min_topics)
    return out.select("as_of", "user_id", F.col("n").alias("subscription_attempts"))


def mass_delete_counts(messages: DataFrame, grid: Grid = DEFAULT_GRID,
                       rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The number of DELETE records in each author's look-back, on intervals of schedule points."""
    rows = _upto(messages, grid).where((F.col("action") == "DELETE") & F.col("msg_from_user_id").isNotNull()) \
        .select("log_id", F.col("msg_from_user_id").alias("user_id"), _t().alias("t")) \
        .dropDuplicates(["log_id"])
    return sl.window_counts(rows, ["user_id"], F.col("t"), rules.mass_delete_window_ms, grid)


def detect_mass_delete(messages: DataFrame, grid: Grid = DEFAULT_GRID,
                       rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Authors with many DELETE records in a short window."""
    found = sl.expand_points(mass_delete_counts(messages, grid, rules), grid, rules.mass_delete_min)
    return found.select("as_of", "user_id", F.col("n").alias("delete_count"))


def off_hours(c: str, rules: RuleConfig):
    hour = F.hour(F.from_utc_timestamp(F.col(c), rules.off_hours_zone))
    return (hour < rules.off_hours_start) | (hour >= rules.off_hours_end)


def off_hours_counts(requests: DataFrame, grid: Grid = DEFAULT_GRID,
                     rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The number of off-hours requests in each user's look-back, on intervals of schedule points."""
    rows = _upto(requests, grid).where((F.col("sess_user_id") != "") & off_hours("log_timestamp", rules)) \
        .select("log_id", F.col("sess_user_id").alias("user_id"), _t().alias("t")) \
        .dropDuplicates(["log_id"])
    return sl.window_counts(rows, ["user_id"], F.col("t"), rules.off_hours_window_ms, grid)


def detect_off_hours(requests: DataFrame, grid: Grid = DEFAULT_GRID,
                     rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Users with many requests outside business hours (local hour of the rule's zone)."""
    found = sl.expand_points(off_hours_counts(requests, grid, rules), grid, rules.off_hours_min)
    return found.select("as_of", "user_id", F.col("n").alias("request_count"))


def detect_privilege_escalation(accounts: DataFrame, grid: Grid = DEFAULT_GRID,
                                rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One row per (as_of, account UPDATE record, distinct ``role:`` tag) in the look-back."""
    rows = _upto(accounts, grid).where((F.col("action") == "UPDATE") & (F.col("user_id") != "")) \
        .select("log_id", "user_id", "tags", _t().alias("t")).dropDuplicates(["log_id"])
    roles = rows.select("log_id", "user_id", "t", F.explode(F.array_distinct(
        F.filter("tags", lambda x: x.startswith("role:")))).alias("role_change"))
    e = sl.enter_point(F.col("t"), grid)
    x = sl.exit_point(F.col("t"), rules.escalation_window_ms, grid)
    points = roles.where(e < x).withColumn("as_of", F.explode(F.sequence(e, x - F.lit(grid.step),
                                                                            F.lit(grid.step))))
    return points.select("as_of", "user_id", "log_id", "role_change")


def detect_volume_anomaly(messages: DataFrame, grid: Grid = DEFAULT_GRID,
                          rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Authors whose records since the start of the previous hour reach the minimum and
    at least ``multiplier`` times their upper-median hourly count over the baseline."""
    rows = _upto(messages, grid).where(F.col("msg_from_user_id").isNotNull()) \
        .select("log_id", F.col("msg_from_user_id").alias("user_id"), _t().alias("t")) \
        .distinct()
    t = F.col("t")
    # Counted at as_of when floor_hour(as_of - 1h) <= t <= as_of, i.e. as_of < hour(t) + 2h.
    current = sl.interval_counts(
        rows, ["user_id"], sl.enter_point(t, grid),
        F.least(ceil_to(floor_to(t, HOUR_MS) + F.lit(rules.volume_current_ms + HOUR_MS), grid.step, grid.start),
                F.lit(grid.last + grid.step)))
    cand = sl.expand_points(current, grid, rules.volume_min_current) \
        .select("user_id", "as_of", F.col("n").alias("current_hour_count"))
    # Only authors who reach the minimum need a median.
    busy = rows.join(cand.select("user_id").distinct(), "user_id", "left_semi")
    hist = sl.hourly_count_histogram(busy, ["user_id"], t, rules.volume_baseline_ms, grid)
    at = sl.histogram_at(hist, ["user_id"], cand)
    med = sl.upper_median_from_histogram(at, ["user_id", "as_of"])
    out = cand.join(med, ["user_id", "as_of"]) \
        .withColumn("median_ratio", F.try_divide(F.col("current_hour_count").cast("double"), F.col("median")))
    out = out.where((F.col("median") > 0) & (F.col("median_ratio") >= F.lit(rules.volume_multiplier)))
    return out.select("as_of", "user_id", "current_hour_count",
                      F.col("median").cast("long").alias("median_hourly"), "median_ratio")


def login_median_by_point(requests: DataFrame, grid: Grid, rules: RuleConfig) -> DataFrame:
    """(as_of, median): upper median of LOGIN counts per (user, hour) over the baseline."""
    logins = _upto(requests, grid).where(F.col("msg_type") == "LOGIN") \
        .select("log_id", "sess_user_id", _t().alias("t")).distinct()
    hist = sl.hourly_count_histogram(logins, [], F.col("t"), rules.dormant_baseline_ms, grid,
                                     per=["sess_user_id"])
    points = hist.withColumn("as_of", F.explode(F.sequence(
        F.col("p"), F.col("q") - F.lit(grid.step), F.lit(grid.step)))).select("as_of", "c", "n")
    return sl.upper_median_from_histogram(points, ["as_of"]).select("as_of", "median")


def detect_inactive_activation(requests: DataFrame, accounts: DataFrame, grid: Grid = DEFAULT_GRID,
                               rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Dormant accounts (no account change within the inactivity period) making at least
    ``floor(multiplier * median)`` requests within the last hour."""
    rows = _upto(requests, grid).where(F.col("sess_user_id") != "") \
        .select("log_id", F.col("sess_user_id").alias("user_id"), _t().alias("t")).distinct()
    current = sl.window_counts(rows, ["user_id"], F.col("t"), rules.dormant_current_ms, grid)
    lowest = int(rules.dormant_multiplier * 1.0)
    cand = sl.expand_points(current, grid, max(lowest, 1)).select(
        "user_id", "as_of", F.col("n").alias("current_hour_requests"))
    medians = login_median_by_point(requests, grid, rules)
    cand = cand.join(medians, "as_of", "left") \
        .withColumn("threshold", F.floor(F.lit(rules.dormant_multiplier) * F.coalesce("median", F.lit(1.0)))) \
        .where(F.col("current_hour_requests") >= F.col("threshold"))
    # Newest account change at or before as_of, by an as-of lookup per user.
    acct = _upto(accounts, grid).select("user_id", _t().alias("t"))
    none = F.lit(None).cast("long")
    marks = acct.select("user_id", F.col("t").alias("at"), F.lit(0).alias("_k"), F.col("t").alias("acct_t"),
                        none.alias("current_hour_requests")) \
        .unionByName(cand.select("user_id", F.col("as_of").alias("at"), F.lit(1).alias("_k"), none.alias("acct_t"),
                                 "current_hour_requests"))
    w = Window.partitionBy("user_id").orderBy("at", "_k").rowsBetween(Window.unboundedPreceding, 0)
    out = marks.withColumn("last_activity", F.max("acct_t").over(w)).where(F.col("_k") == 1) \
        .withColumnRenamed("at", "as_of") \
        .withColumn("last_activity_ts", F.coalesce("last_activity", F.lit(0)).cast("long")) \
        .where(F.col("last_activity_ts") < F.col("as_of") - F.lit(rules.dormant_inactive_ms))
    return out.select("as_of", "user_id", "current_hour_requests", "last_activity_ts")
