"""What followed a password attack: logins from new addresses, and what was done from there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chataudit.config import DEFAULT_GRID, DEFAULT_RULES, Grid, RuleConfig
from chataudit.operators import detectors
from chataudit.operators import sliding as sl
from chataudit.operators.events import request_status


def attacking_logins(requests: DataFrame, grid: Grid = DEFAULT_GRID, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The failed logins (``log_id``, ``user_id``, ``address``, ``at``) that belong to a password attack.

    These lie in the look-back of a detection: of spraying from their address, or of stuffing on their user.
    """
    failed = detectors.failed_logins(requests).where("sess_remote_addr != ''").select(
        "log_id", F.col("sess_user_id").alias("user_id"), F.col("sess_remote_addr").alias("address"), F.unix_millis("log_timestamp").alias("at"))

    def covered(found: DataFrame, subject: str, window_ms: int) -> DataFrame:
        # A login lies in the look-back of a few points of the schedule only.
        first, end = sl.enter_point(F.col("at"), grid), sl.exit_point(F.col("at"), window_ms, grid)
        points = failed.where(first < end).withColumn("as_of", F.explode(F.sequence(first, end - F.lit(grid.step), F.lit(grid.step))))
        return points.join(found.select("as_of", F.col("user_id").alias(subject)), ["as_of", subject], "left_semi").select(failed.columns)

    sprayed = covered(detectors.detect_password_spraying(requests, grid, rules), "address", rules.spraying_window_ms)
    stuffed = covered(detectors.detect_credential_stuffing(requests, grid, rules), "user_id", rules.stuffing_window_ms)
    return sprayed.unionByName(stuffed).dropDuplicates(["log_id"])


def attack_outcomes(requests: DataFrame, grid: Grid = DEFAULT_GRID, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """For each attacked user, the first later login from an address new to them, and the requests from there.

    An address is new if the user had no successful login from it before the first
    attack. Without such a login, ``requests_after`` is 0 and the columns on the
    login are NULL. Copies of a request count once.
    """
    by_address = attacking_logins(requests, grid, rules).groupBy("user_id", "address").agg(
        F.count("*").alias("attempts"), F.min("at").alias("first_attempt_at"))
    attacked = by_address.groupBy("user_id").agg(F.sum("attempts").alias("attempts"), F.min("first_attempt_at").alias("first_attempt_at"))
    known = requests.where("sess_remote_addr != ''").select(
        "log_id", F.col("sess_user_id").alias("user_id"), F.col("sess_remote_addr").alias("address"), F.unix_millis("log_timestamp").alias("at"),
        "msg_type", "sess_auth_level")
    logins = known.where((F.col("msg_type") == "LOGIN") & (request_status("sess_auth_level") == "success")) \
        .groupBy("user_id", "address").agg(F.min("at").alias("at"))
    suspects = logins.join(attacked, "user_id").where("at >= first_attempt_at").groupBy("user_id").agg(F.min(F.struct("at", "address")).alias("s")) \
        .select("user_id", F.col("s.at").alias("suspect_at"), F.col("s.address").alias("address"))
    after = known.select("log_id", "user_id", "address", "at").join(suspects, ["user_id", "address"]).where("at >= suspect_at") \
        .dropDuplicates(["log_id"]).groupBy("user_id").agg(F.count("*").alias("requests_after"))
    sources = by_address.select("user_id", "address", F.lit(True).alias("from_attacker"))
    judged = suspects.join(sources, ["user_id", "address"], "left").join(after, "user_id", "left") \
        .withColumn("from_attacker", F.coalesce("from_attacker", F.lit(False)))
    return attacked.join(judged, "user_id", "left").select(
        "user_id", "attempts", "first_attempt_at", "suspect_at", F.col("address").alias("suspect_address"), "from_attacker",
        F.coalesce("requests_after", F.lit(0)).alias("requests_after"))
