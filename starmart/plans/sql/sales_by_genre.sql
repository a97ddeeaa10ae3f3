SELECT genre_name, CAST(sum(global_sales) AS BIGINT) AS total_sales FROM fact GROUP BY genre_name ORDER BY total_sales DESC
