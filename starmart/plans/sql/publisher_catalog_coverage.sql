, t AS (SELECT DISTINCT publisher, name FROM silver_sales WHERE publisher IS NOT NULL AND name IS NOT NULL)
SELECT publisher AS publisher_name, count(*) AS sold_titles,
       count(*) FILTER (WHERE name IN (SELECT name FROM silver_catalog)) AS matched_titles,
       100.0 * count(*) FILTER (WHERE name IN (SELECT name FROM silver_catalog)) / count(*) AS coverage_pct
FROM t GROUP BY publisher
