WITH b AS (SELECT DISTINCT ON (beat_id) * FROM worker_beats), o AS (
  SELECT *, sum(CASE WHEN kind = 'online' OR rn = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY worker ORDER BY ts, beat_id) AS sid
  FROM (SELECT *, row_number() OVER (PARTITION BY worker ORDER BY ts, beat_id) AS rn FROM b)
), s AS (
  SELECT worker, sid, min(ts) AS session_start, max(ts) AS session_end, arg_max(kind, (epoch_us(ts), beat_id)) AS last_kind,
         count(*) AS beats, max(processed) AS max_processed
  FROM o GROUP BY worker, sid
)
SELECT worker, session_start, session_end, CASE WHEN last_kind = 'offline' THEN 'offline' ELSE 'lost' END AS ended,
       beats, max_processed, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS uptime_s
FROM s
