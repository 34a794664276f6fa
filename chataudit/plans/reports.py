"""Message report, export, incident, export-job and retention jobs over a folder of tables.

Jobs that append to a log (export states, triage versions, exports) write
to a fresh folder under the session's checkpoint folder; the given tables
are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.config import DEFAULT_AS_OF_MS, ms
from chataudit.operators import exports as ex
from chataudit.operators import incidents as inc
from chataudit.operators import messages as mg
from chataudit.operators import retention
from chataudit.operators.export_queue import ExportQueue
from chataudit.plans.tables import Tables
from chataudit.session import scratch_path
from chataudit.sources.sinks import append_new, write_table

#: As-of time of the suppression check job.
SUPPRESSION_AS_OF_MS = ms("2025-04-15T00:00:00Z")
#: Bulk triage applied by the status update job.
BULK_STATUS, BULK_COMMENT = "dismissed", "bulk review"
#: Reason recorded when open export jobs are cancelled.
CANCEL_MESSAGE = "cancelled: service shutdown"


def filter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All non-delete message records, one per log_id."""
    return mg.filter_messages(Tables(spark, folder).messages)


def count_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The number of non-delete message records, uncapped."""
    return mg.count_messages(Tables(spark, folder).messages)


def latest_account_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current display name."""
    return mg.latest_account_names(Tables(spark, folder).accounts)


def enrich_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every author's name from accounts, else from the directory."""
    t = Tables(spark, folder)
    authors = t.messages.select(F.col("msg_from_user_id").alias("user_id"))
    return mg.enrich_user_names(authors, t.accounts, t.directory)


def message_report(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 10,000 non-delete message records with author names."""
    t = Tables(spark, folder)
    return mg.message_report(t.messages, t.accounts, t.directory)


def select_for_export(spark: SparkSession, folder: str) -> DataFrame:
    """The records a default export selects (every non-delete record up to now)."""
    return mg.select_for_export(Tables(spark, folder).messages)


def check_export(spark: SparkSession, folder: str) -> DataFrame:
    """Directory check of every author as a requested user, with the selection size."""
    t = Tables(spark, folder)
    return mg.check_export(t.messages, t.directory)


def latest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every selected message."""
    return mg.latest_messages(mg.select_for_export(Tables(spark, folder).messages))


def _job_log_copy(spark: SparkSession, t: Tables) -> str:
    """A job log of this run, seeded with the given job history."""
    path = scratch_path(spark, "export_job_log")
    write_table(t.raw("export_job_log"), path)
    return path


def _export(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    t = Tables(spark, folder)
    job_log = _job_log_copy(spark, t)
    prefix = scratch_path(spark, "exports")

    def append_state(rows: DataFrame) -> None:
        rows.write.mode("append").parquet(job_log)

    _, out = ex.run_export(spark, t.messages, t.accounts, t.directory, job_log, prefix, fmt,
                           append_state=append_state)
    return read_export(spark, out, fmt)


def read_export(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read an export back into its typed columns."""
    if fmt == "csv":
        df = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("nullValue", None).option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .schema("message_id long, topic_id string, user_id string, user_name string, "
                      "timestamp long, content string, is_deleted boolean")
              .csv(path))
        return df
    df = spark.read.schema(
        "messageId long, topicId string, userId string, userName string, timestamp long, "
        "content string, isDeleted boolean").json(path)
    return df.select(*[F.col(k).alias(c) for k, c in zip(
        ["messageId", "topicId", "userId", "userName", "timestamp", "content", "isDeleted"],
        ex.mg_cols())])


def export_messages_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export every selected message as CSV and return the rows as read back."""
    return _export(spark, folder, "csv")


def export_messages_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export every selected message as JSON Lines and return the rows as read back."""
    return _export(spark, folder, "json")


def run_export_queue(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """Export the messages that each of ``requests`` (kind, value) asks for; returns the outcomes."""
    t = Tables(spark, folder)
    queue = ExportQueue(spark, _job_log_copy(spark, t), scratch_path(spark, "exports"), scratch_path(spark, "export_queue"))
    return queue.run(requests, t.messages, t.accounts, t.directory)


def enrichment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How the names of a default export were resolved."""
    t = Tables(spark, folder)
    return ex.enrichment_stats(ex.export_rows(t.messages, t.accounts, t.directory))


def current_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every export job."""
    return ex.current_exports(Tables(spark, folder).exports)


def record_export_state(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Cancel every pending or running job: append a 'failed' state for each."""
    t = Tables(spark, folder)
    job_log = _job_log_copy(spark, t)
    jobs = spark.read.parquet(job_log)
    open_jobs = ex.current_exports(jobs).where(F.col("status").isin("pending", "running")) \
        .select("export_id", F.lit("failed").alias("status"),
                F.lit(CANCEL_MESSAGE).alias("error_message"))
    rows = ex.new_job_states(jobs, open_jobs, as_of)
    appended = scratch_path(spark, "export_states")
    write_table(rows, appended)
    new = spark.read.parquet(appended)
    new.write.mode("append").parquet(job_log)
    return new


def compact_export_history(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Rewrite the job history as one versioned row per job."""
    path = scratch_path(spark, "export_job_log_compacted")
    write_table(ex.compact_export_history(Tables(spark, folder).exports, as_of), path)
    return spark.read.parquet(path)


def current_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every incident."""
    return inc.current_incidents(Tables(spark, folder).incidents)


def list_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most recently detected current incidents."""
    return inc.list_incidents(inc.current_incidents(Tables(spark, folder).incidents))


def incident_by_id(spark: SparkSession, folder: str, incident_id: "str | None" = None) -> DataFrame:
    """Lookup of one incident; by default the most recently detected one."""
    current = inc.current_incidents(Tables(spark, folder).incidents)
    if incident_id is None:
        top = current.orderBy(F.col("detected_at").desc(), F.col("incident_id")).select("incident_id") \
            .limit(1).collect()
        incident_id = top[0][0] if top else ""
    return inc.incident_by_id(current, incident_id)


def incident_details(spark: SparkSession, folder: str) -> DataFrame:
    """The details of every current incident as key and value rows."""
    return inc.incident_details(inc.current_incidents(Tables(spark, folder).incidents))


def update_incident_status(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Dismiss every open incident with a bulk-review comment, as new versions."""
    t = Tables(spark, folder)
    log = scratch_path(spark, "incident_log")
    write_table(t.raw("incident_log"), log)
    current = inc.current_incidents(spark.read.parquet(log))
    updates = current.where(F.col("status") == "open").select(
        "incident_id", F.lit(BULK_STATUS).alias("status"), F.lit(BULK_COMMENT).alias("comment"))
    versions = inc.triage_versions(current, updates, as_of)
    appended = scratch_path(spark, "incident_versions")
    write_table(versions, appended)
    new = spark.read.parquet(appended)
    append_new(new, log, ["incident_id", "updated_at"])
    return new


def incident_context(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 50 events of each incident's user around its detection."""
    t = Tables(spark, folder)
    return inc.incident_context(inc.current_incidents(t.incidents), t.requests, t.messages)


def suppress_open(spark: SparkSession, folder: str, as_of: int = SUPPRESSION_AS_OF_MS) -> DataFrame:
    """Suppression check of every (type, user) seen in the incident log, and of each type alone."""
    t = Tables(spark, folder)
    incidents = t.incidents
    cands = incidents.select("type", "user_id").distinct().unionByName(
        incidents.select("type", F.lit(None).cast("string").alias("user_id")).distinct())
    return inc.suppress_open(cands, inc.current_incidents(incidents), as_of)


def retention_report(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Row counts and rows past retention of every table with a policy."""
    t = Tables(spark, folder)
    tables = {name: t.raw(name) for name in retention.TIME_COLUMNS}
    return retention.retention_report(t.policies, tables, as_of)


#: As-of time of the retention job: two months after the logs end.
RETENTION_AS_OF_MS = ms("2025-07-01T00:00:00Z")


def enforce_retention(spark: SparkSession, folder: str, as_of: int = RETENTION_AS_OF_MS, target: "str | None" = None) -> DataFrame:
    """Copy each log with a policy to ``target`` (by default a fresh folder) without the rows past retention."""
    t = Tables(spark, folder)
    tables = {name: spark.read.parquet(t.path(name)) for name in retention.policy_days(t.policies)}
    return retention.enforce_retention(t.policies, tables, target or scratch_path(spark, "retained"), as_of)
