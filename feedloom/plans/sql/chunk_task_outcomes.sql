WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), p AS (
  SELECT name, task_id, state, json_extract_string(kwargs, '$.source') AS source,
         TRY_CAST(json_extract(kwargs, '$.offset') AS BIGINT) AS "offset",
         TRY_CAST(json_extract(kwargs, '$.limit') AS BIGINT) AS "limit"
  FROM ev WHERE kwargs IS NOT NULL AND json_valid(kwargs)
), t AS (
  SELECT name, source, "offset", task_id, max("limit") AS lim,
         bool_or(state = 'SUCCESS') AS ok, bool_or(state = 'FAILURE') AS bad
  FROM p WHERE source IS NOT NULL AND "offset" IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT name, source, "offset", max(lim) AS "limit", count(*) AS tasks,
       count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE bad AND NOT ok) AS failed
FROM t GROUP BY 1, 2, 3
