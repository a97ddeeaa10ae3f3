, t AS (SELECT release_year, publisher_name, CAST(sum(global_sales) AS BIGINT) AS total_sales FROM dated_fact GROUP BY ALL)
SELECT release_year, publisher_name, total_sales,
       CAST(rank() OVER (PARTITION BY release_year ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM t
