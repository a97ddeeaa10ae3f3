, cat_names AS (SELECT DISTINCT name FROM catalog_records WHERE name IS NOT NULL)
, unmatched AS (
  SELECT DISTINCT name FROM silver_sales
  WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM cat_names)
)
, norm_left AS (
  SELECT name AS sales_name,
         lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
  FROM unmatched
)
, norm_right AS (
  SELECT name AS catalog_name,
         lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
  FROM cat_names
)
, pairs AS (SELECT DISTINCT sales_name, catalog_name FROM norm_left JOIN norm_right USING (norm))
SELECT p.sales_name, list_sort(list(DISTINCT p.catalog_name)) AS catalog_names,
       (SELECT count(DISTINCT c.id) FROM catalog_records c
        WHERE c.name IN (SELECT q.catalog_name FROM pairs q WHERE q.sales_name = p.sales_name)) AS record_count
FROM pairs p GROUP BY p.sales_name
