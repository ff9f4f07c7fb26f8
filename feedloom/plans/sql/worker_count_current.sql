WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), w AS (SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, count(DISTINCT worker) AS workers FROM ev GROUP BY 1)
SELECT avg(workers) AS avg_workers, max(window_start) AS last_window_start, arg_max(workers, window_start) AS last_workers FROM w
