SELECT CAST(row_number() OVER (ORDER BY c DESC, name) AS INTEGER) AS rank, name, c AS no_of_products
FROM (SELECT name, count(*) AS c FROM catalog_base WHERE name IS NOT NULL GROUP BY name)
QUALIFY rank <= 20
