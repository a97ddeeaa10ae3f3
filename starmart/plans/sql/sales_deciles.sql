, tiles AS (SELECT global_sales, ntile(10) OVER (ORDER BY global_sales DESC) AS decile FROM fact)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS row_count, min(global_sales) AS min_global_sales,
       max(global_sales) AS max_global_sales, CAST(sum(global_sales) AS BIGINT) AS total_sales
FROM tiles GROUP BY decile
