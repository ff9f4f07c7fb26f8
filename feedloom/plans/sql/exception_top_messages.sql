WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), c AS (
  SELECT name, split_part(regexp_extract(exception, '^[^\r\n]*'), ':', 1) AS error_class, count(*) AS events
  FROM ev WHERE state IN ('FAILURE', 'RETRY') AND exception IS NOT NULL GROUP BY 1, 2
)
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY events DESC, error_class) AS INTEGER) AS rank, error_class, events
FROM c QUALIFY rank <= 5
