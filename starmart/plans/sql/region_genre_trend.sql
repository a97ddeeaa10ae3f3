, g AS (SELECT release_year, genre_name, sum(na_sales) AS na, sum(eu_sales) AS eu, sum(jp_sales) AS jp, sum(other_sales) AS ot FROM dated_fact GROUP BY release_year, genre_name)
, t AS (
  SELECT r.region, release_year, genre_name, CAST(CASE r.region WHEN 'North America' THEN na WHEN 'Europe' THEN eu WHEN 'Japan' THEN jp ELSE ot END AS BIGINT) AS region_sales
  FROM g, regions r
)
SELECT region, release_year, genre_name, region_sales,
       100.0 * region_sales / nullif(sum(region_sales) OVER (PARTITION BY region, release_year), 0) AS genre_share
FROM t
