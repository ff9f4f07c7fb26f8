WITH b AS (SELECT DISTINCT ON (beat_id) * FROM worker_beats), o AS (
  SELECT worker, ts, processed, lag(processed) OVER (PARTITION BY worker ORDER BY ts, beat_id) AS prev FROM b
), i AS (
  SELECT worker, ts, CASE WHEN processed - prev >= 0 THEN processed - prev ELSE processed END AS inc FROM o WHERE prev IS NOT NULL
)
SELECT worker, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, sum(inc) AS processed_delta, sum(inc) / 3600.0 AS rate_per_s FROM i GROUP BY 1, 2
