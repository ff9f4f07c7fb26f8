WITH f AS (
  SELECT file_name, kind, arrived_at,
         timezone('UTC', strptime(regexp_extract(file_name, '(\d{8}T\d{6})', 1), '%Y%m%dT%H%M%S')) AS exported_at
  FROM feed_files
)
SELECT file_name, kind, exported_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(exported_at)) / 1e6 AS lag_s,
       EXISTS (SELECT 1 FROM f g WHERE g.kind = f.kind AND g.exported_at > f.exported_at
               AND g.arrived_at < f.arrived_at) AS overtaken
FROM f
