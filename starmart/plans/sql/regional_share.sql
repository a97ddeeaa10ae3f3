, totals AS (
  SELECT r.region, CAST(CASE r.region WHEN 'North America' THEN sum_na WHEN 'Europe' THEN sum_eu
                                      WHEN 'Japan' THEN sum_jp ELSE sum_ot END AS BIGINT) AS region_sales
  FROM (SELECT sum(na_sales) AS sum_na, sum(eu_sales) AS sum_eu, sum(jp_sales) AS sum_jp, sum(other_sales) AS sum_ot FROM fact) s,
       regions r
)
SELECT region, region_sales, 100.0 * region_sales / nullif(sum(region_sales) OVER (), 0) AS region_share
FROM totals ORDER BY region_sales DESC
