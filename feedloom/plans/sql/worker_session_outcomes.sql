WITH b AS (SELECT DISTINCT worker, ts, kind FROM worker_beats),
starts AS (SELECT worker, ts AS session_start FROM b WHERE kind = 'online' UNION SELECT worker, min(ts) FROM b GROUP BY worker),
s AS (
  SELECT starts.worker, session_start, max(ts) AS session_end, max_by(kind = 'offline', (ts, kind = 'offline')) AS off
  FROM b ASOF JOIN starts ON b.worker = starts.worker AND b.ts >= session_start GROUP BY 1, 2),
e AS (SELECT * FROM task_state_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
a AS (
  SELECT arg_min(worker, (ts, event_id)) FILTER (state = 'STARTED') AS worker, min(ts) FILTER (state = 'STARTED') AS started,
    bool_or(state = 'SUCCESS') AS ok, bool_or(state IN ('FAILURE', 'RETRY')) AS bad
  FROM e GROUP BY task_id, retries HAVING started IS NOT NULL),
d AS (
  SELECT a.worker, session_start, count(*) AS attempts, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok AND bad) AS failed,
    count(*) FILTER (NOT ok AND NOT bad) AS unfinished
  FROM a ASOF LEFT JOIN starts ON a.worker = starts.worker AND started >= session_start GROUP BY 1, 2)
SELECT coalesce(s.worker, d.worker) AS worker, s.session_start, session_end,
  CASE WHEN off THEN 'offline' WHEN NOT off THEN 'lost' END AS ended,
  coalesce(attempts, 0) AS attempts, coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed, coalesce(unfinished, 0) AS unfinished
FROM s FULL JOIN d ON s.worker = d.worker AND s.session_start = d.session_start
