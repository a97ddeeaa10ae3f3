, g AS (SELECT genre_name, sum(na_sales) AS na, sum(eu_sales) AS eu, sum(jp_sales) AS jp, sum(other_sales) AS ot FROM fact GROUP BY genre_name)
, t AS (
  SELECT genre_name, r.region, CAST(CASE r.region WHEN 'North America' THEN na WHEN 'Europe' THEN eu WHEN 'Japan' THEN jp ELSE ot END AS BIGINT) AS region_sales
  FROM g, regions r
)
SELECT genre_name, region, region_sales,
       100.0 * region_sales / nullif(sum(region_sales) OVER (PARTITION BY genre_name), 0) AS region_share
FROM t
