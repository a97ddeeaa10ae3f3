SELECT platform_name, CAST(ceil(avg(global_sales)) AS BIGINT) AS avg_sales_per_game, count(*) AS title_count
FROM fact GROUP BY platform_name ORDER BY avg_sales_per_game DESC
