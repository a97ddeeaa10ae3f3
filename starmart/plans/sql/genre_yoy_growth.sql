, t AS (SELECT genre_name, release_year, CAST(sum(global_sales) AS BIGINT) AS total_sales FROM dated_fact GROUP BY ALL)
SELECT a.genre_name, a.release_year, a.total_sales, b.total_sales AS prev_year_sales,
       100.0 * (a.total_sales - b.total_sales) / nullif(b.total_sales, 0) AS growth_pct
FROM t a LEFT JOIN t b ON a.genre_name = b.genre_name AND b.release_year = a.release_year - 1
