WITH b AS (SELECT DISTINCT ON (beat_id) * FROM worker_beats), hrs AS (
  SELECT unnest(generate_series((SELECT min(epoch_us(ts)) FROM b) // 3600000000, (SELECT max(epoch_us(ts)) FROM b) // 3600000000)) AS hr
), w AS (SELECT DISTINCT worker FROM b),
g AS (SELECT hr, worker FROM hrs CROSS JOIN w),
l AS (
  SELECT g.hr, g.worker,
         (SELECT struct_pack(kind := b.kind, ts := b.ts, freq := b.freq) FROM b
          WHERE b.worker = g.worker AND epoch_us(b.ts) <= g.hr * 3600000000
          ORDER BY b.ts DESC, b.beat_id DESC LIMIT 1) AS last
  FROM g
)
SELECT to_timestamp(hr * 3600) AS hour_start,
       count(*) FILTER (WHERE last.kind IN ('online', 'heartbeat')
                         AND epoch_us(last.ts) >= hr * 3600000000 - 3 * last.freq * 1e6) AS alive_workers
FROM l GROUP BY hr
