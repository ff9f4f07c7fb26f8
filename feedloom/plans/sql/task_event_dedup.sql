SELECT event_id, task_id, ts, received_at, name, worker, state, runtime_s, latency_s, retries,
       exception, kwargs, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_s, copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM task_state_log
) WHERE rn = 1
