WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), o AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, event_id DESC) AS la,
            row_number() OVER (PARTITION BY task_id, state = 'RETRY' ORDER BY ts, event_id) AS fr
  FROM ev
)
SELECT task_id,
       max(name) FILTER (WHERE state = 'RETRY' AND fr = 1) AS name,
       CAST(max(retries) + 1 AS INTEGER) AS attempts,
       max(state) FILTER (WHERE la = 1) AS final_state,
       max(regexp_extract(exception, '^[^\r\n]*')) FILTER (WHERE state = 'RETRY' AND fr = 1) AS first_error
FROM o GROUP BY task_id HAVING max(retries) >= 1
