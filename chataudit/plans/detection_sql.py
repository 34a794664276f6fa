"""Brute-force SQL statements of the detection rules, used to test them.

Each statement joins every schedule point with every row of its look-back
(a plain range join), which is simple enough to trust and too slow to run
at scale. Tables are referenced by their names; times are epoch ms.
"""

#: Schedule points of the default grid: every 5 minutes, 2025-03-01T00:05Z to 2025-05-01T00:00Z.
GRID_CTE = "g AS (SELECT range AS as_of FROM range(1740787500000, 1746057600001, 300000))"

FAILED_LOGINS_CTE = """f AS (SELECT DISTINCT log_id, coalesce(sess_remote_addr, '') AS addr,
       sess_user_id AS u, epoch_ms(log_timestamp) AS t
  FROM client_req_log
  WHERE msg_type = 'LOGIN' AND coalesce(sess_auth_level, '') = '0' AND coalesce(sess_user_id, '') <> '')"""

PASSWORD_SPRAYING_SQL = f"""
WITH {GRID_CTE}, {FAILED_LOGINS_CTE}
SELECT g.as_of, f.addr AS user_id, count(DISTINCT f.u) AS ip_attempt_count
FROM g JOIN f ON f.t BETWEEN g.as_of - 300000 AND g.as_of
GROUP BY 1, 2 HAVING count(DISTINCT f.u) >= 10
"""

CREDENTIAL_STUFFING_SQL = f"""
WITH {GRID_CTE}, {FAILED_LOGINS_CTE}
SELECT g.as_of, f.u AS user_id, count(DISTINCT f.addr) AS user_attempt_count
FROM g JOIN f ON f.t BETWEEN g.as_of - 300000 AND g.as_of
WHERE f.addr <> ''
GROUP BY 1, 2 HAVING count(DISTINCT f.addr) >= 10
"""

CONCURRENT_SESSIONS_SQL = f"""
WITH {GRID_CTE},
r AS (SELECT DISTINCT sess_user_id AS u, sess_remote_addr AS addr, epoch_ms(log_timestamp) AS t
  FROM client_req_log
  WHERE coalesce(sess_user_id, '') <> '' AND coalesce(sess_remote_addr, '') <> '')
SELECT g.as_of, r.u AS user_id, count(DISTINCT r.addr) AS unique_ips
FROM g JOIN r ON r.t BETWEEN g.as_of - 900000 AND g.as_of
GROUP BY 1, 2 HAVING count(DISTINCT r.addr) >= 3
"""

MASS_DELETE_SQL = f"""
WITH {GRID_CTE},
d AS (SELECT DISTINCT log_id, msg_from_user_id AS u, epoch_ms(log_timestamp) AS t
  FROM message_log WHERE action = 'DELETE' AND msg_from_user_id IS NOT NULL)
SELECT g.as_of, d.u AS user_id, count(*) AS delete_count
FROM g JOIN d ON d.t BETWEEN g.as_of - 60000 AND g.as_of
GROUP BY 1, 2 HAVING count(*) >= 10
"""

TOPIC_ENUMERATION_SQL = f"""
WITH {GRID_CTE},
s AS (SELECT DISTINCT user_id AS u, topic, epoch_ms(log_timestamp) AS t
  FROM subscription_log WHERE action = 'CREATE' AND user_id <> '')
SELECT g.as_of, s.u AS user_id, count(DISTINCT s.topic) AS subscription_attempts
FROM g JOIN s ON s.t BETWEEN g.as_of - 600000 AND g.as_of
GROUP BY 1, 2 HAVING count(DISTINCT s.topic) >= 5
"""

OFF_HOURS_SQL = f"""
WITH {GRID_CTE},
r AS (SELECT DISTINCT log_id, sess_user_id AS u, epoch_ms(log_timestamp) AS t
  FROM client_req_log
  WHERE coalesce(sess_user_id, '') <> ''
    AND (hour(log_timestamp AT TIME ZONE 'Europe/Moscow') < 9
         OR hour(log_timestamp AT TIME ZONE 'Europe/Moscow') >= 19))
SELECT g.as_of, r.u AS user_id, count(*) AS request_count
FROM g JOIN r ON r.t BETWEEN g.as_of - 86400000 AND g.as_of
GROUP BY 1, 2 HAVING count(*) >= 20
"""

PRIVILEGE_ESCALATION_SQL = f"""
WITH {GRID_CTE},
a AS (SELECT DISTINCT log_id, user_id, epoch_ms(log_timestamp) AS t, unnest(tags) AS role_change
  FROM account_log WHERE action = 'UPDATE' AND user_id <> '')
SELECT DISTINCT g.as_of, a.user_id, a.log_id, a.role_change
FROM g JOIN a ON a.t BETWEEN g.as_of - 3600000 AND g.as_of
WHERE starts_with(a.role_change, 'role:')
"""

VOLUME_ANOMALY_SQL = f"""
WITH {GRID_CTE},
m AS (SELECT DISTINCT log_id, msg_from_user_id AS u, epoch_ms(log_timestamp) AS t
  FROM message_log WHERE msg_from_user_id IS NOT NULL),
cur AS (SELECT g.as_of, m.u, count(*) AS current_hour_count
  FROM g JOIN m ON m.t <= g.as_of
   AND m.t >= ((g.as_of - 3600000) // 3600000) * 3600000
  GROUP BY 1, 2 HAVING count(*) >= 50),
hours AS (SELECT c.as_of, c.u, m.t // 3600000 AS h, count(*) AS n
  FROM cur c JOIN m ON m.u = c.u AND m.t BETWEEN c.as_of - 2592000000 AND c.as_of
  GROUP BY 1, 2, 3),
ranked AS (SELECT as_of, u, n, row_number() OVER (PARTITION BY as_of, u ORDER BY n) AS k,
       count(*) OVER (PARTITION BY as_of, u) AS total FROM hours),
med AS (SELECT as_of, u, n AS median_hourly FROM ranked WHERE k = total // 2 + 1)
SELECT c.as_of, c.u AS user_id, c.current_hour_count, med.median_hourly,
       c.current_hour_count / med.median_hourly AS median_ratio
FROM cur c JOIN med USING (as_of, u)
WHERE c.current_hour_count / med.median_hourly >= 10.0
"""

#: SQL per detection query name.
ATTACK_OUTCOMES_SQL = f"""
WITH spraying AS ({PASSWORD_SPRAYING_SQL}), stuffing AS ({CREDENTIAL_STUFFING_SQL}), {FAILED_LOGINS_CTE},
a AS (SELECT * FROM f WHERE addr <> '' AND (
    EXISTS (SELECT 1 FROM spraying d WHERE d.user_id = f.addr AND f.t BETWEEN d.as_of - 300000 AND d.as_of)
    OR EXISTS (SELECT 1 FROM stuffing d WHERE d.user_id = f.u AND f.t BETWEEN d.as_of - 300000 AND d.as_of))),
users AS (SELECT u, count(*) AS attempts, min(t) AS since FROM a GROUP BY 1),
r AS (SELECT DISTINCT log_id, sess_user_id AS u, sess_remote_addr AS addr, epoch_ms(log_timestamp) AS t,
        msg_type = 'LOGIN' AND coalesce(sess_auth_level, '') NOT IN ('0', '') AS login FROM client_req_log),
new AS (SELECT r.u, r.t, r.addr FROM r JOIN users USING (u) WHERE login AND addr <> '' AND r.t >= since
        AND NOT EXISTS (SELECT 1 FROM r b WHERE b.login AND b.u = r.u AND b.addr = r.addr AND b.t < since)
        QUALIFY row_number() OVER (PARTITION BY r.u ORDER BY r.t, r.addr) = 1)
SELECT users.u AS user_id, attempts, since AS first_attempt_at, new.t AS suspect_at, new.addr AS suspect_address,
  CASE WHEN new.t IS NOT NULL THEN EXISTS (SELECT 1 FROM a WHERE a.u = users.u AND a.addr = new.addr) END AS from_attacker,
  (SELECT count(*) FROM r WHERE r.u = users.u AND r.addr = new.addr AND r.t >= new.t) AS requests_after
FROM users LEFT JOIN new ON new.u = users.u
"""

DETECTION_SQL = {
    "detect_password_spraying": PASSWORD_SPRAYING_SQL,
    "detect_credential_stuffing": CREDENTIAL_STUFFING_SQL,
    "detect_concurrent_sessions": CONCURRENT_SESSIONS_SQL,
    "detect_mass_delete": MASS_DELETE_SQL,
    "detect_topic_enumeration": TOPIC_ENUMERATION_SQL,
    "detect_off_hours": OFF_HOURS_SQL,
    "detect_privilege_escalation": PRIVILEGE_ESCALATION_SQL,
    "detect_volume_anomaly": VOLUME_ANOMALY_SQL,
}

INACTIVE_ACTIVATION_SQL = f"""
WITH {GRID_CTE},
r AS (SELECT DISTINCT log_id, coalesce(sess_user_id, '') AS u, epoch_ms(log_timestamp) AS t, msg_type
  FROM client_req_log),
cur AS (SELECT g.as_of, r.u, count(*) AS c
  FROM g JOIN r ON r.t BETWEEN g.as_of - 3600000 AND g.as_of
  WHERE r.u <> '' GROUP BY 1, 2 HAVING count(*) >= 5),
pts AS (SELECT DISTINCT as_of FROM cur),
lh AS (SELECT p.as_of, r.u, r.t // 3600000 AS h, count(*) AS n
  FROM pts p JOIN r ON r.msg_type = 'LOGIN' AND r.t BETWEEN p.as_of - 2592000000 AND p.as_of
  GROUP BY 1, 2, 3),
ranked AS (SELECT as_of, n, row_number() OVER (PARTITION BY as_of ORDER BY n) AS k,
       count(*) OVER (PARTITION BY as_of) AS total FROM lh),
med AS (SELECT as_of, n AS m FROM ranked WHERE k = total // 2 + 1),
acct AS (SELECT user_id AS u, epoch_ms(log_timestamp) AS t FROM account_log),
last AS (SELECT c.as_of, c.u, max(a.t) AS last_t
  FROM cur c LEFT JOIN acct a ON a.u = c.u AND a.t <= c.as_of GROUP BY 1, 2)
SELECT c.as_of, c.u AS user_id, c.c AS current_hour_requests,
       coalesce(l.last_t, 0) AS last_activity_ts
FROM cur c JOIN last l USING (as_of, u) LEFT JOIN med USING (as_of)
WHERE c.c >= floor(5.0 * coalesce(med.m, 1.0))
  AND coalesce(l.last_t, 0) < c.as_of - 2592000000
"""

DETECTION_SQL["detect_inactive_activation"] = INACTIVE_ACTIVATION_SQL
