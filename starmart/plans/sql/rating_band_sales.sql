SELECT CAST(floor(rating / 10) * 10 AS INTEGER) AS rating_band, count(*) AS title_count,
       CAST(sum(global_sales) AS BIGINT) AS total_sales, CAST(sum(global_sales) AS DOUBLE) / count(*) AS avg_sales
FROM fact GROUP BY ALL
