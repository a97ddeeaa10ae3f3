, g AS (SELECT publisher_name, sum(na_sales) AS na, sum(eu_sales) AS eu, sum(jp_sales) AS jp, sum(other_sales) AS ot FROM fact GROUP BY publisher_name)
, t AS (
  SELECT r.region, publisher_name, CAST(CASE r.region WHEN 'North America' THEN na WHEN 'Europe' THEN eu WHEN 'Japan' THEN jp ELSE ot END AS BIGINT) AS region_sales
  FROM g, regions r
)
, k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY region_sales DESC, publisher_name ASC) AS rk FROM t)
SELECT region, CAST(rk AS INTEGER) AS sales_rank, publisher_name, region_sales FROM k WHERE rk <= 5
