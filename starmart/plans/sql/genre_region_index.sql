, g AS (SELECT genre_name, sum(na_sales) AS na, sum(eu_sales) AS eu, sum(jp_sales) AS jp, sum(other_sales) AS ot FROM fact GROUP BY genre_name)
, t AS (
  SELECT genre_name, r.region, CASE r.region WHEN 'North America' THEN na WHEN 'Europe' THEN eu WHEN 'Japan' THEN jp ELSE ot END AS s
  FROM g, regions r
)
, gs AS (SELECT genre_name, region, 100.0 * s / nullif(sum(s) OVER (PARTITION BY genre_name), 0) AS genre_share FROM t)
, ms AS (SELECT region, 100.0 * sum(s) / nullif(sum(sum(s)) OVER (), 0) AS market_share FROM t GROUP BY region)
SELECT gs.genre_name, gs.region, gs.genre_share, ms.market_share,
       100.0 * gs.genre_share / nullif(ms.market_share, 0) AS sales_index
FROM gs JOIN ms ON gs.region = ms.region
