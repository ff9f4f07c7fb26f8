WITH r AS (
  SELECT p.file_id, f.file_name, f.arrived_at, p.row_no,
         CASE WHEN p.name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.name END AS name,
         CASE WHEN p.sku IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.sku END AS sku,
         CASE WHEN p.description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.description END AS description,
         CASE WHEN p.category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.category END AS category
  FROM product_feed p JOIN feed_files f ON f.file_id = p.file_id
  UNION ALL
  SELECT p.file_id, f.file_name, f.arrived_at, p.row_no,
         CASE WHEN p.name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.name END AS name,
         CASE WHEN p.sku IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.sku END AS sku,
         CASE WHEN p.description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.description END AS description,
         CASE WHEN p.category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.category END AS category
  FROM product_updates p JOIN feed_files f ON f.file_id = p.file_id
), k AS (
  SELECT *,
         row_number() OVER (PARTITION BY file_id, sku, name ORDER BY row_no) AS rk,
         row_number() OVER (PARTITION BY file_id, name, sku, description, category ORDER BY row_no) AS rx
  FROM r
)
SELECT file_name, count(*) AS records,
       count(*) FILTER (WHERE name IS NULL) AS null_names,
       count(*) FILTER (WHERE sku IS NULL) AS null_skus,
       count(*) FILTER (WHERE description IS NULL) AS null_descriptions,
       count(*) FILTER (WHERE rk > 1) AS repeated_keys,
       count(*) FILTER (WHERE rx > 1) AS exact_repeats,
       count(DISTINCT name) AS distinct_names
FROM k GROUP BY file_name
