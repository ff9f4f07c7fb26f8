WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), c AS (
  SELECT name, count(*) FILTER (WHERE state = 'SUCCESS') AS successes, count(*) FILTER (WHERE state = 'FAILURE') AS failures,
         count(*) FILTER (WHERE state = 'RETRY') AS retries
  FROM ev WHERE state IN ('SUCCESS', 'FAILURE', 'RETRY') GROUP BY name
)
SELECT name, successes, failures, retries,
       CASE WHEN successes + failures > 0 THEN failures / (successes + failures) END AS failure_ratio,
       retries / (successes + failures + retries) AS retry_ratio
FROM c
