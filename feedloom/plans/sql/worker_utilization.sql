WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), s AS (
  SELECT task_id, retries, arg_min(worker, ts) AS worker, min(ts) AS st FROM ev WHERE state = 'STARTED' GROUP BY 1, 2
), e AS (
  SELECT task_id, retries, min(ts) AS et FROM ev WHERE state IN ('SUCCESS', 'FAILURE', 'RETRY') GROUP BY 1, 2
), a AS (
  SELECT s.worker, epoch_us(s.st) AS su, epoch_us(e.et) AS eu FROM s JOIN e USING (task_id, retries)
), h AS (
  SELECT worker, su, eu, unnest(generate_series(su // 3600000000, greatest(eu, su) // 3600000000)) AS hr FROM a
)
SELECT worker, to_timestamp(hr * 3600) AS hour_start,
       sum(greatest(least(eu, (hr + 1) * 3600000000) - greatest(su, hr * 3600000000), 0)) / 1e6 AS busy_s,
       count(*) FILTER (WHERE su // 3600000000 = hr) AS attempts_started
FROM h GROUP BY 1, 2
HAVING busy_s > 0 OR attempts_started > 0
