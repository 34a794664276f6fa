"""Reference SQL of queries on states over time, threads, attacks, stored rollups and retention, used to test them.

Each statement compares every record with every point in time it may matter for.
"""

from chataudit.plans.analytics_sql import DAY, DISTINCT_REQUESTS_CTE, LABEL_CASE
from chataudit.plans.detection_sql import ATTACK_OUTCOMES_SQL

MESSAGE_AUDIENCE_SQL = """
WITH m AS (SELECT DISTINCT log_id, msg_topic, msg_seq_id, log_timestamp AS t FROM message_log WHERE action = 'CREATE'),
newest AS (SELECT m.log_id, s.user_id, arg_max(s.action, (s.log_timestamp, s.log_id)) AS action
           FROM m JOIN subscription_log s ON s.topic = m.msg_topic AND s.log_timestamp <= m.t
           WHERE s.user_id <> '' GROUP BY 1, 2)
SELECT m.log_id, m.msg_topic AS topic_id, CAST(m.msg_seq_id AS BIGINT) AS message_id, epoch_ms(m.t) AS timestamp,
       (count(*) FILTER (n.action <> 'DELETE')) AS members
FROM m LEFT JOIN newest n ON n.log_id = m.log_id GROUP BY ALL
"""

ROLE_HISTORY_SQL = """
WITH a AS (SELECT user_id, log_timestamp AS t, CASE WHEN arg_max(action, log_id) = 'DELETE' THEN [] ELSE
             list_filter(coalesce(arg_max(coalesce(tags, []), log_id), []), lambda x: x LIKE 'role:%') END AS roles
           FROM account_log WHERE user_id <> '' GROUP BY 1, 2),
held AS (SELECT DISTINCT user_id, t, unnest(roles) AS role FROM a),
ends AS (SELECT h.user_id, h.role, h.t,
           (SELECT min(x.t) FROM a x WHERE x.user_id = h.user_id AND x.t > h.t AND NOT list_contains(x.roles, h.role)) AS till
         FROM held h)
SELECT user_id, role, epoch_ms(min(t)) AS from_ts, epoch_ms(till) AS to_ts FROM ends GROUP BY user_id, role, till
"""

DAILY_SUMMARIES_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE},
users AS (SELECT {DAY} AS day, usr AS name, count(*) AS value FROM r WHERE usr <> '' GROUP BY 1, 2
          QUALIFY row_number() OVER (PARTITION BY day ORDER BY value DESC, name) <= 20)
SELECT {DAY} AS day, 'by_type' AS section, {LABEL_CASE} AS name, count(*) AS value FROM r GROUP BY 1, 3
UNION ALL SELECT day, 'top_users', name, value FROM users
UNION ALL SELECT {DAY}, 'by_hour', CAST(t // 3600000 % 24 AS VARCHAR), count(*) FROM r GROUP BY 1, 3
"""

#: The logs that retention applies to, with their time columns.
LOG_TIMES = {"client_req_log": "log_timestamp", "message_log": "log_timestamp", "subscription_log": "log_timestamp",
             "account_log": "log_timestamp", "incident_log": "detected_at", "export_job_log": "created_at"}

#: As of 2025-07-01T00:00:00Z.
ENFORCE_RETENTION_SQL = "WITH t AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, epoch_ms({time}) AS t FROM {table}" for table, time in LOG_TIMES.items()) + f"""),
e AS (SELECT table_name, {DAY} AS day, coalesce(t < 1751328000000 - CAST(retention_days AS BIGINT) * 86400000, false) AS expired
      FROM t JOIN retention_policies USING (table_name))
SELECT table_name, CAST(year(day) * 100 + month(day) AS INTEGER) AS month,
       count(*) FILTER (NOT expired) AS kept_rows, count(*) FILTER (expired) AS removed_rows
FROM e GROUP BY 1, 2
"""

MESSAGE_THREADS_SQL = """
WITH RECURSIVE c AS (SELECT msg_topic AS topic_id, CAST(msg_seq_id AS BIGINT) AS message_id,
    arg_max(coalesce(msg_head['reply'], ''), (log_timestamp, log_id)) AS reply
  FROM message_log WHERE action = 'CREATE' GROUP BY 1, 2),
m AS (SELECT topic_id, message_id, CASE WHEN regexp_full_match(reply, ':[0-9]+') AND TRY_CAST(reply[2:] AS BIGINT) BETWEEN 1 AND message_id - 1
    THEN TRY_CAST(reply[2:] AS BIGINT) END AS parent_id FROM c),
walk AS (SELECT topic_id, message_id, message_id AS reached, CAST(0 AS BIGINT) AS depth FROM m
  UNION ALL SELECT w.topic_id, w.message_id, m.parent_id, depth + 1 FROM walk w JOIN m ON m.topic_id = w.topic_id AND m.message_id = w.reached
  WHERE m.parent_id IS NOT NULL)
SELECT m.topic_id, m.message_id, any_value(parent_id) AS parent_id, arg_max(reached, depth) AS root_id, max(depth) AS depth
FROM m JOIN walk w ON w.topic_id = m.topic_id AND w.message_id = m.message_id GROUP BY 1, 2
"""

MISSING_MESSAGES_SQL = """
WITH l AS (SELECT msg_topic AS topic_id, CAST(msg_seq_id AS BIGINT) AS id, min(msg_timestamp) AS t FROM message_log GROUP BY 1, 2),
span AS (SELECT topic_id, min(id) AS lo, greatest(max(id), (SELECT max(greatest(read_id, recv_id)) FROM subscription_log s
           WHERE s.topic = l.topic_id)) AS hi FROM l GROUP BY 1),
lost AS (SELECT topic_id, unnest(range(lo, hi + 1)) AS id FROM span EXCEPT SELECT topic_id, id FROM l),
runs AS (SELECT topic_id, min(id) AS first_id, max(id) AS last_id, count(*) AS messages
         FROM (SELECT *, id - row_number() OVER (PARTITION BY topic_id ORDER BY id) AS run FROM lost) GROUP BY topic_id, run)
SELECT r.*, a.t AS lost_after, b.t AS lost_before
FROM runs r JOIN l a ON a.topic_id = r.topic_id AND a.id = r.first_id - 1 LEFT JOIN l b ON b.topic_id = r.topic_id AND b.id = r.last_id + 1
"""

HISTORY_SQL = {
    "attack_outcomes": ATTACK_OUTCOMES_SQL,
    "message_threads": MESSAGE_THREADS_SQL,
    "missing_messages": MISSING_MESSAGES_SQL,
    "enforce_retention": ENFORCE_RETENTION_SQL,
    "message_audience": MESSAGE_AUDIENCE_SQL,
    "role_history": ROLE_HISTORY_SQL,
    "daily_summaries": DAILY_SUMMARIES_SQL,
}
