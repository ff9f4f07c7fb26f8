SELECT sku, name, count(*) AS n_rows,
       count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) AS n_descriptions
FROM catalog_base
WHERE sku IS NOT NULL AND name IS NOT NULL
GROUP BY sku, name
HAVING count(*) > 1
