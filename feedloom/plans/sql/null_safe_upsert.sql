WITH r AS (
  SELECT p.file_id, f.file_name, f.arrived_at, p.row_no,
         CASE WHEN p.name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.name END AS name,
         CASE WHEN p.sku IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.sku END AS sku,
         CASE WHEN p.description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.description END AS description,
         CASE WHEN p.category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE p.category END AS category
  FROM product_updates p JOIN feed_files f ON f.file_id = p.file_id
), s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, name ORDER BY arrived_at DESC, file_name DESC, row_no) AS rn FROM r
  ) WHERE rn = 1
)
SELECT c.sku, c.name, CASE WHEN s.rn IS NOT NULL THEN s.description ELSE c.description END AS description
FROM catalog_base c LEFT JOIN s ON c.sku IS NOT DISTINCT FROM s.sku AND c.name IS NOT DISTINCT FROM s.name
UNION ALL
SELECT sku, name, description FROM s
WHERE NOT EXISTS (SELECT 1 FROM catalog_base c
                  WHERE c.sku IS NOT DISTINCT FROM s.sku AND c.name IS NOT DISTINCT FROM s.name)
