, r AS (SELECT DISTINCT id, name, first_release_date, total_rating FROM catalog_records WHERE name IS NOT NULL)
SELECT name, count(DISTINCT id) AS record_count, count(DISTINCT id) FILTER (WHERE total_rating IS NOT NULL) AS rated_count,
       count(DISTINCT first_release_date) AS distinct_dates,
       DATE '1970-01-01' + CAST(floor(min(first_release_date) / 86400) AS INTEGER) AS earliest_release
FROM r GROUP BY name HAVING count(DISTINCT id) >= 2
