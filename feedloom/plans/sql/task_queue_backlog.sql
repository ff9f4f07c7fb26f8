WITH e AS (SELECT * FROM task_state_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
a AS (
  SELECT min(ts) FILTER (state = 'RECEIVED') AS received, min(ts) FILTER (state = 'STARTED') AS started,
    coalesce(min(ts) FILTER (state IN ('STARTED', 'REVOKED')), (SELECT max(ts) FROM e)) AS taken,
    min(ts) FILTER (state IN ('SUCCESS', 'FAILURE', 'RETRY', 'REVOKED')) AS ended
  FROM e GROUP BY task_id, retries),
s AS (SELECT 'waiting' AS kind, received AS b, taken AS e FROM a WHERE received < taken
  UNION ALL SELECT 'running', started, ended FROM a WHERE started < ended),
w AS (SELECT unnest(generate_series(time_bucket(INTERVAL 5 minutes, min(b)), max(e), INTERVAL 5 minutes)) AS w FROM s),
-- the number of open spans is greatest where one begins, or where the window does
m AS (SELECT DISTINCT kind, time_bucket(INTERVAL 5 minutes, b) AS w, b AS t FROM s
  UNION SELECT kind, w, w FROM w, (SELECT DISTINCT kind FROM s)),
o AS (SELECT m.kind, w, t, count(*) AS n FROM m JOIN s ON s.kind = m.kind AND s.b <= t AND t < s.e GROUP BY ALL)
SELECT w AS window_start, coalesce(max(n) FILTER (kind = 'waiting'), 0) AS peak_waiting,
  coalesce(max(n) FILTER (kind = 'running'), 0) AS peak_running
FROM o GROUP BY w
