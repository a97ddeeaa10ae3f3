, t AS (SELECT platform_name, release_year, CAST(sum(global_sales) AS BIGINT) AS year_sales FROM dated_fact GROUP BY ALL)
SELECT platform_name, release_year, year_sales,
       CAST(sum(year_sales) OVER (PARTITION BY platform_name ORDER BY release_year) AS BIGINT) AS cumulative_sales
FROM t
