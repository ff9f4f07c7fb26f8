WITH v AS (
  SELECT file_id, file_name, arrived_at FROM feed_files
  WHERE kind = 'update' AND list_contains(string_split(header, ','), 'name')
    AND list_contains(string_split(header, ','), 'sku') AND list_contains(string_split(header, ','), 'description')
), r AS (
  SELECT v.file_id, v.file_name, v.arrived_at, p.row_no, CASE WHEN p.name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.name END AS name, CASE WHEN p.sku IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.sku END AS sku, CASE WHEN p.description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.description END AS description
  FROM product_updates p JOIN v ON v.file_id = p.file_id
), k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, sku, name ORDER BY row_no) AS rn FROM r
                 WHERE sku IS NOT NULL AND name IS NOT NULL) WHERE rn = 1
), g AS (
  SELECT sku, name, count(*) AS n_files,
         count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) AS n_values
  FROM k GROUP BY sku, name
), w AS (
  SELECT sku, name, file_name AS winning_file, description AS winning_description,
         row_number() OVER (PARTITION BY sku, name ORDER BY arrived_at DESC, file_name DESC) AS wn
  FROM k
)
SELECT g.sku, g.name, g.n_files, g.n_values, w.winning_file, w.winning_description
FROM g JOIN w ON w.sku = g.sku AND w.name = g.name AND w.wn = 1
WHERE g.n_files >= 2 AND g.n_values >= 2
