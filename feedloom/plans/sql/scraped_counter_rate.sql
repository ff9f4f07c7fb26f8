WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, task_id NULLS FIRST, ts NULLS FIRST, name NULLS FIRST, worker NULLS FIRST, state NULLS FIRST, runtime_s NULLS FIRST, latency_s NULLS FIRST, retries NULLS FIRST, exception NULLS FIRST, kwargs NULLS FIRST) AS rn FROM task_state_log
  ) WHERE rn = 1
), c AS (
  SELECT name, state, CAST(ceil(epoch_us(ts) / 5000000.0) AS BIGINT) AS inst, count(*) AS n FROM ev GROUP BY ALL
), cum AS (
  SELECT name, state, inst, sum(n) OVER (PARTITION BY name, state ORDER BY inst) AS c FROM c
), s AS (
  SELECT name, state, min(inst) AS b0 FROM c GROUP BY ALL
), e AS (
  SELECT max(CAST(ceil(epoch_us(ts) / 5000000.0) AS BIGINT)) AS last_b FROM ev
), g AS (
  SELECT s.name, s.state, s.b0,
         unnest(generate_series(CAST(ceil(s.b0 / 12.0) AS BIGINT), CAST(ceil(e.last_b / 12.0) AS BIGINT))) * 12 AS l
  FROM s CROSS JOIN e
), q AS (
  SELECT name, state, l, greatest(l - 59, b0) AS f FROM g WHERE l - greatest(l - 59, b0) >= 1
), qf AS (
  SELECT q.*, cum.c AS cf FROM q ASOF JOIN cum ON q.name = cum.name AND q.state = cum.state AND q.f >= cum.inst
), ql AS (
  SELECT qf.*, cum.c AS cl FROM qf ASOF JOIN cum ON qf.name = cum.name AND qf.state = cum.state AND qf.l >= cum.inst
), r AS (
  SELECT *, (l - f) * 5.0 AS sampled, CAST(cl - cf AS DOUBLE) AS inc,
         CASE WHEN (f - (l - 60)) * 5.0 >= 5.5 THEN 2.5 ELSE (f - (l - 60)) * 5.0 END AS ts0
  FROM ql
), r2 AS (
  SELECT *, CASE WHEN inc > 0 AND sampled * cf / inc < ts0 THEN sampled * cf / inc ELSE ts0 END AS ts1 FROM r
)
SELECT to_timestamp(l * 5) AS eval_time, state, sum(inc * (sampled + ts1) / sampled / 300.0) AS rate
FROM r2 GROUP BY 1, 2
