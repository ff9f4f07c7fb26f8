WITH d AS (SELECT *, time_bucket(INTERVAL 5 minutes, ts) AS w FROM task_state_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
e AS (SELECT * FROM d WHERE w > (SELECT max(w) FROM d) - INTERVAL 3 hours),
le AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]) AS le),
top AS (SELECT state, name, count(*) AS n FROM e WHERE state IN ('STARTED', 'SUCCESS', 'FAILURE', 'RETRY') GROUP BY state, name
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY n DESC, name) <= 15)
SELECT 'state_rate' AS panel, w AS window_start, state AS series, count(*) / 300 AS value FROM e GROUP BY w, state
UNION ALL SELECT 'rate', w, NULL, count(*) / 300 FROM e GROUP BY w
UNION ALL SELECT 'runtime', w, NULL, count(*) FILTER (runtime_s <= le) / 300 / 15 FROM e, le WHERE runtime_s IS NOT NULL GROUP BY w
UNION ALL SELECT 'latency', w, NULL, count(*) FILTER (latency_s <= le) / 300 / 15 FROM e, le WHERE latency_s IS NOT NULL GROUP BY w
UNION ALL SELECT 'workers', w, NULL, count(DISTINCT worker) FROM e GROUP BY w
UNION ALL SELECT state, NULL, name, n FROM top
