"""Declared schemas of the log, state and dimension tables.

Tables are always read with these schemas, never inferred, so a file with a
missing column yields NULLs and a file with a wrong type fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
TS = TimestampType()
ARR = ArrayType(StringType())
MAP = MapType(StringType(), StringType())


def _schema(*cols: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


CLIENT_REQ_LOG = _schema(
    ("log_id", S), ("log_timestamp", TS),
    ("sess_session_id", S), ("sess_user_id", S), ("sess_auth_level", S),
    ("sess_remote_addr", S), ("sess_user_agent", S), ("sess_device_id", S),
    ("sess_language", S), ("msg_type", S), ("msg_id", S), ("msg_topic", S),
    ("extra_attachments", ARR), ("extra_on_behalf_of", S), ("extra_auth_level", S),
    ("hi_user_agent", S), ("hi_ver", S), ("hi_device_id", S), ("hi_lang", S),
    ("hi_platform", S), ("hi_background", BooleanType()),
    ("acc_user_id", S), ("acc_scheme", S), ("acc_login", BooleanType()), ("acc_state", S),
    ("acc_auth_level", S), ("acc_tmp_scheme", S), ("acc_tags", ARR),
    ("login_scheme", S), ("sub_topic", S), ("leave_unsub", BooleanType()),
    ("pub_no_echo", BooleanType()), ("pub_head", MAP), ("pub_content", S),
    ("get_what", S), ("set_topic", S), ("del_what", S), ("del_user_id", S),
    ("del_hard", BooleanType()), ("note_what", S), ("note_seq_id", IntegerType()),
    ("note_event", S),
)

MESSAGE_LOG = _schema(
    ("log_id", S), ("log_timestamp", TS), ("action", S), ("msg_topic", S),
    ("msg_from_user_id", S), ("msg_timestamp", LongType()), ("msg_deleted_at", LongType()),
    ("msg_seq_id", IntegerType()), ("msg_head", MAP), ("msg_content", S),
)

SUBSCRIPTION_LOG = _schema(
    ("log_id", S), ("log_timestamp", TS), ("action", S), ("topic", S), ("user_id", S),
    ("del_id", IntegerType()), ("read_id", IntegerType()), ("recv_id", IntegerType()),
    ("mode_want", S), ("mode_given", S), ("private", S),
)

ACCOUNT_LOG = _schema(
    ("log_id", S), ("log_timestamp", TS), ("action", S), ("user_id", S),
    ("default_acs_auth", S), ("default_acs_anon", S), ("public", S), ("tags", ARR),
)

INCIDENT_LOG = _schema(
    ("incident_id", S), ("detected_at", TS), ("type", S), ("status", S),
    ("user_id", S), ("details", S), ("updated_at", TS),
)

EXPORT_JOB_LOG = _schema(
    ("export_id", S), ("status", S), ("format", S), ("created_at", TS), ("completed_at", TS),
    ("download_url", S), ("error_message", S), ("file_size_bytes", LongType()),
    ("row_version", LongType()),
)

USER_DIRECTORY = _schema(("uid", S), ("display_name", S))

RETENTION_POLICIES = _schema(
    ("table_name", S), ("database", S), ("engine", S), ("ttl_expression", S),
    ("retention_days", IntegerType()),
)

SCHEMAS = {
    "client_req_log": CLIENT_REQ_LOG,
    "message_log": MESSAGE_LOG,
    "subscription_log": SUBSCRIPTION_LOG,
    "account_log": ACCOUNT_LOG,
    "incident_log": INCIDENT_LOG,
    "export_job_log": EXPORT_JOB_LOG,
    "user_directory": USER_DIRECTORY,
    "retention_policies": RETENTION_POLICIES,
}

#: String columns of the request log whose absent value is ''.
REQUEST_DEFAULT_EMPTY = (
    "sess_session_id", "sess_user_id", "sess_auth_level", "sess_remote_addr",
    "sess_user_agent", "sess_device_id", "sess_language", "msg_type", "msg_id", "msg_topic",
)

#: Array and map columns whose absent value is empty, per table.
EMPTY_COLLECTIONS = {
    "client_req_log": ("extra_attachments", "acc_tags", "pub_head"),
    "message_log": ("msg_head",),
    "account_log": ("tags",),
}

#: Within-month sort order of each stored log (the storage sort key).
SORT_KEYS = {
    "client_req_log": ("log_timestamp", "sess_user_id", "msg_type"),
    "message_log": ("log_timestamp", "msg_topic", "msg_seq_id"),
    "subscription_log": ("log_timestamp", "topic", "user_id", "action"),
    "account_log": ("log_timestamp", "user_id", "action"),
}
