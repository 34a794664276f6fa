"""Small log tables built row by row for scenario tests.

All ids, names and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chataudit.sources.logs import with_defaults
from chataudit.sources.schemas import SCHEMAS

#: The fixed "now" of the scenarios: 2025-04-01T12:00:00Z.
AS_OF = 1743508800000


def ts(offset_s: float) -> dt.datetime:
    """The time ``offset_s`` seconds after AS_OF, as a UTC datetime."""
    return dt.datetime.fromtimestamp(AS_OF / 1000 + offset_s, tz=dt.timezone.utc)


def table(spark: SparkSession, name: str, rows: "list[dict]") -> DataFrame:
    """A table with the declared schema; unspecified columns are NULL, then defaults apply."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return with_defaults(spark.createDataFrame(data, schema), name)


_seq = [0]


def uid(prefix: str = "id") -> str:
    _seq[0] += 1
    return f"00000000-0000-4000-8000-{_seq[0]:012d}" if prefix == "id" else f"{prefix}{_seq[0]}"


def request(t: float, msg_type: str, user: str = "usr1", ip: str = "10.0.0.1", auth: str = "20",
            session: str = "", **extra) -> dict:
    row = {"log_id": uid(), "log_timestamp": ts(t), "msg_type": msg_type, "sess_user_id": user,
           "sess_remote_addr": ip, "sess_auth_level": auth, "sess_session_id": session}
    row.update(extra)
    return row


def message(t: float, action: str, user: "str | None" = "usr1", topic: str = "grp1", seq: int = 1,
            content: "str | None" = "hello") -> dict:
    return {"log_id": uid(), "log_timestamp": ts(t), "action": action, "msg_topic": topic,
            "msg_from_user_id": user, "msg_seq_id": seq, "msg_timestamp": AS_OF, "msg_content": content}


def subscription(t: float, action: str, user: str = "usr1", topic: str = "grp1") -> dict:
    return {"log_id": uid(), "log_timestamp": ts(t), "action": action, "user_id": user, "topic": topic}


def account(t: float, action: str, user: str = "usr1", public: "str | None" = None,
            tags: "list[str] | None" = None) -> dict:
    return {"log_id": uid(), "log_timestamp": ts(t), "action": action, "user_id": user,
            "public": public, "tags": tags or []}
