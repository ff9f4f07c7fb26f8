SELECT sku, count(DISTINCT name) AS n_names, list_sort(list(DISTINCT name)) AS names, count(*) AS n_rows
FROM catalog_base
WHERE sku IS NOT NULL AND name IS NOT NULL
GROUP BY sku
HAVING count(DISTINCT name) >= 2
