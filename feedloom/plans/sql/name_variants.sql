WITH c AS (
  SELECT name, lower(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS n
  FROM catalog_base WHERE name IS NOT NULL GROUP BY name
)
SELECT canonical, count(*) AS n_variants, list_sort(list(name)) AS variants, sum(n) AS n_rows
FROM c GROUP BY canonical HAVING count(*) >= 2
