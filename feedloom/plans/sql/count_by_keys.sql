SELECT sku, count(*) AS no_of_products FROM catalog_base GROUP BY sku
