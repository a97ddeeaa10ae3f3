, p AS (SELECT Publisher, lower(regexp_replace(Publisher, '^\s+|\s+$', '', 'g')) AS publisher_norm
        FROM title_sales WHERE Publisher IS NOT NULL AND Publisher <> 'N/A')
SELECT publisher_norm, list_sort(list(DISTINCT Publisher)) AS variants, count(DISTINCT Publisher) AS variant_count,
       count(*) AS row_count
FROM p GROUP BY publisher_norm HAVING count(DISTINCT Publisher) >= 2
