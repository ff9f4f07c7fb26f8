SELECT CASE grouping(name, sku) WHEN 0 THEN 'name_sku' WHEN 1 THEN 'name' ELSE 'all' END AS level,
       name, sku, count(*) AS no_of_products
FROM catalog_base
GROUP BY ROLLUP (name, sku)
