WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), o AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, event_id DESC) AS la FROM ev
)
SELECT task_id, name, worker, ts AS started_at, retries FROM o
WHERE la = 1 AND state = 'STARTED' AND epoch_us(ts) < (SELECT max(epoch_us(ts)) FROM ev) - 3600000000
