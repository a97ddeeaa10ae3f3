SELECT publisher_name, count(*) AS titles_released, CAST(ceil(avg(global_sales)) AS BIGINT) AS avg_sales_per_title
FROM fact GROUP BY publisher_name HAVING count(*) >= 5 ORDER BY avg_sales_per_title DESC
