WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), o AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts, event_id) AS fi,
            row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, event_id DESC) AS la
  FROM ev
)
SELECT task_id,
       max(name) FILTER (WHERE fi = 1) AS name,
       min(ts) FILTER (WHERE state = 'RECEIVED') AS first_received,
       min(ts) FILTER (WHERE state = 'STARTED') AS first_started,
       max(CASE WHEN la = 1 AND state IN ('SUCCESS', 'FAILURE', 'REVOKED') THEN ts END) AS finished_at,
       max(state) FILTER (WHERE la = 1) AS final_state,
       CAST(max(retries) + 1 AS INTEGER) AS attempts,
       sum(runtime_s) AS total_runtime_s,
       sum(latency_s) AS total_wait_s
FROM o GROUP BY task_id
