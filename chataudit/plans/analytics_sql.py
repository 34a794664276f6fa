"""Reference SQL of the rollup, analytics, label and name queries, used to test them.

Statements read the tables by name. Days and hours are computed from epoch
milliseconds so they are UTC whatever the database's time zone.
"""

DISTINCT_REQUESTS_CTE = """r AS (SELECT DISTINCT log_id, epoch_ms(log_timestamp) AS t,
       coalesce(msg_type, '') AS msg_type, coalesce(sess_user_id, '') AS usr FROM client_req_log)"""

DAY = "DATE '1970-01-01' + CAST(t // 86400000 AS INTEGER)"

#: The 13-entry label lookup, as SQL.
LABEL_CASE = """CASE upper(msg_type)
  WHEN 'LOGIN' THEN 'auth.login' WHEN 'HI' THEN 'auth.session_start' WHEN 'BYE' THEN 'auth.logout'
  WHEN 'REG' THEN 'auth.register' WHEN 'PUB' THEN 'message.create' WHEN 'EDIT' THEN 'message.edit'
  WHEN 'DEL' THEN 'message.delete' WHEN 'HDEL' THEN 'message.hard_delete' WHEN 'CREATE' THEN 'topic.create'
  WHEN 'DELETE' THEN 'topic.delete' WHEN 'JOIN' THEN 'subscription.join' WHEN 'LEAVE' THEN 'subscription.leave'
  WHEN 'ROLE' THEN 'subscription.role_change' ELSE 'unknown.' || msg_type END"""

ROLLUP_DAILY_TYPES_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT {DAY} AS day, msg_type, count(*) AS cnt FROM r GROUP BY 1, 2
"""

ROLLUP_DAILY_USERS_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT {DAY} AS day, usr AS usr_id, count(*) AS event_count FROM r WHERE usr <> '' GROUP BY 1, 2
"""

ROLLUP_DAILY_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT log_id, epoch_ms(log_timestamp) AS t, action FROM message_log)
SELECT {DAY} AS day,
       CASE action WHEN 'CREATE' THEN 'PUB' WHEN 'UPDATE' THEN 'EDIT' WHEN 'DELETE' THEN 'DEL' ELSE action END
         AS msg_type,
       count(*) AS cnt
FROM m GROUP BY 1, 2
"""

MERGE_ROLLUP_SQL = ROLLUP_DAILY_TYPES_SQL

EVENTS_BY_TYPE_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT {LABEL_CASE} AS label, count(*) AS count
FROM r WHERE {DAY} BETWEEN DATE '2025-03-01' AND DATE '2025-05-01' GROUP BY 1
"""

TOP_USERS_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE},
u AS (SELECT usr AS user_id, count(*) AS count FROM r
      WHERE usr <> '' AND {DAY} BETWEEN DATE '2025-03-01' AND DATE '2025-05-01' GROUP BY 1)
SELECT user_id, count, CAST(row_number() OVER (ORDER BY count DESC, user_id) AS INTEGER) AS rank
FROM u ORDER BY count DESC, user_id LIMIT 20
"""

ACTIVITY_BY_HOUR_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT CAST((t // 3600000) % 24 AS INTEGER) AS hour, count(*) AS count
FROM r WHERE (t // 3600000) * 3600000 BETWEEN 1740787200000 AND 1746057600000 GROUP BY 1
"""

TIMESERIES_HOURLY_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT (t // 3600000) * 3600000 AS ts, count(*) AS value
FROM r WHERE msg_type = 'LOGIN' AND (t // 3600000) * 3600000 BETWEEN 1740787200000 AND 1746057600000
GROUP BY 1
"""

TIMESERIES_DAILY_SQL = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT (t // 86400000) * 86400000 AS ts, count(*) AS value
FROM r WHERE msg_type = 'PUB' AND {DAY} BETWEEN DATE '2025-03-01' AND DATE '2025-05-01' GROUP BY 1
"""

CLASSIFY_SIMPLE_SQL = f"""
WITH r AS (SELECT DISTINCT log_id, coalesce(msg_type, '') AS msg_type FROM client_req_log)
SELECT msg_type, {LABEL_CASE} AS label, count(*) AS rows FROM r GROUP BY 1
"""

COUNT_MESSAGES_SQL = """
SELECT count(DISTINCT log_id) AS total FROM message_log WHERE action <> 'DELETE'
"""

LATEST_ACCOUNT_NAMES_SQL = """
WITH a AS (SELECT DISTINCT log_id, log_timestamp, user_id, public FROM account_log WHERE public IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_timestamp DESC, log_id DESC) AS rn FROM a)
SELECT user_id, public,
       CASE WHEN regexp_matches(public, '^[ \\t\\n\\r\\f\\v]*$') THEN NULL ELSE public END AS user_name
FROM r WHERE rn = 1
"""

#: SQL per query name.
ANALYTICS_SQL = {
    "rollup_daily_types": ROLLUP_DAILY_TYPES_SQL,
    "rollup_daily_users": ROLLUP_DAILY_USERS_SQL,
    "rollup_daily_messages": ROLLUP_DAILY_MESSAGES_SQL,
    "merge_rollup": MERGE_ROLLUP_SQL,
    "events_by_type": EVENTS_BY_TYPE_SQL,
    "top_users": TOP_USERS_SQL,
    "activity_by_hour": ACTIVITY_BY_HOUR_SQL,
    "timeseries_hourly": TIMESERIES_HOURLY_SQL,
    "timeseries_daily": TIMESERIES_DAILY_SQL,
    "classify_simple": CLASSIFY_SIMPLE_SQL,
    "count_messages": COUNT_MESSAGES_SQL,
    "latest_account_names": LATEST_ACCOUNT_NAMES_SQL,
}

FILTER_MESSAGES_SQL = """
SELECT DISTINCT log_id, epoch_ms(log_timestamp) AS log_timestamp, action, msg_topic, msg_from_user_id,
       msg_seq_id, msg_content
FROM message_log WHERE action <> 'DELETE'
"""

SELECT_FOR_EXPORT_SQL = """
SELECT DISTINCT log_id, epoch_ms(log_timestamp) AS log_timestamp, action, msg_topic, msg_from_user_id,
       msg_seq_id, msg_content
FROM message_log
WHERE action <> 'DELETE' AND epoch_ms(log_timestamp) BETWEEN 0 AND 1746057600000
"""

LATEST_MESSAGES_SQL = """
WITH s AS (SELECT DISTINCT log_id, epoch_ms(log_timestamp) AS t, action, msg_topic, msg_from_user_id,
                  msg_seq_id, msg_content
           FROM message_log
           WHERE action <> 'DELETE' AND epoch_ms(log_timestamp) BETWEEN 0 AND 1746057600000),
r AS (SELECT *, row_number() OVER (PARTITION BY msg_topic, msg_seq_id ORDER BY t DESC, log_id DESC) AS rn FROM s)
SELECT CAST(msg_seq_id AS BIGINT) AS message_id, msg_topic AS topic_id, msg_from_user_id AS user_id,
       t AS timestamp,
       CASE WHEN msg_content IS NULL OR regexp_matches(msg_content, '^[ \\t\\n\\r\\f\\v]*$') THEN NULL
            ELSE msg_content END AS content,
       action = 'DELETE' AS is_deleted
FROM r WHERE rn = 1
"""

RETENTION_REPORT_SQL = """
WITH t AS (
  SELECT 'client_req_log' AS name, epoch_ms(log_timestamp) AS ts FROM client_req_log
  UNION ALL SELECT 'message_log', epoch_ms(log_timestamp) FROM message_log
  UNION ALL SELECT 'subscription_log', epoch_ms(log_timestamp) FROM subscription_log
  UNION ALL SELECT 'account_log', epoch_ms(log_timestamp) FROM account_log
  UNION ALL SELECT 'incident_log', epoch_ms(detected_at) FROM incident_log
  UNION ALL SELECT 'export_job_log', epoch_ms(created_at) FROM export_job_log),
c AS (SELECT p.table_name, count(t.ts) AS row_count,
             CASE WHEN p.retention_days IS NULL THEN 0
                  ELSE count(*) FILTER (WHERE t.ts < 1746057600000 - CAST(p.retention_days AS BIGINT) * 86400000) END AS expired_rows
      FROM retention_policies p JOIN t ON t.name = p.table_name GROUP BY p.table_name, p.retention_days)
SELECT p.table_name, p.database, p.engine, p.ttl_expression, p.retention_days, c.row_count, c.expired_rows
FROM retention_policies p LEFT JOIN c USING (table_name)
"""

ANALYTICS_SQL.update({
    "filter_messages": FILTER_MESSAGES_SQL,
    "select_for_export": SELECT_FOR_EXPORT_SQL,
    "latest_messages": LATEST_MESSAGES_SQL,
    "retention_report": RETENTION_REPORT_SQL,
})
