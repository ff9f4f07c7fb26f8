WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), c AS (
  SELECT state, name, count(*) AS events FROM ev WHERE state IN ('STARTED', 'SUCCESS', 'FAILURE', 'RETRY') GROUP BY 1, 2
)
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY events DESC, name) AS INTEGER) AS rank, name, events
FROM c QUALIFY rank <= 15
