WITH r AS (
  SELECT p.file_id, f.file_name, f.arrived_at, p.row_no,
         CASE WHEN p.name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.name END AS name,
         CASE WHEN p.sku IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.sku END AS sku,
         CASE WHEN p.description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.description END AS description,
         CASE WHEN p.category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.category END AS category
  FROM product_feed p JOIN feed_files f ON f.file_id = p.file_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY sku, name ORDER BY arrived_at, file_name, row_no) AS rn FROM r
)
SELECT name, count(*) AS no_of_products FROM k WHERE rn = 1 GROUP BY name
