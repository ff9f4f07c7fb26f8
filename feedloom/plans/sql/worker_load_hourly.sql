WITH b AS (SELECT DISTINCT ON (beat_id) * FROM worker_beats)
SELECT worker, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, count(*) AS beats, avg(load_1m) AS avg_load, max(active) AS max_active,
       count(*) FILTER (WHERE kind = 'offline') AS offline_beats
FROM b GROUP BY 1, 2
