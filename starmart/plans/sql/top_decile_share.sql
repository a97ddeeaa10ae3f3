, tiles AS (SELECT global_sales, ntile(10) OVER (ORDER BY global_sales DESC) AS decile FROM fact)
SELECT 100.0 * sum(CASE WHEN decile = 1 THEN global_sales END) / nullif(sum(global_sales), 0) AS top_10pct_sales_share
FROM tiles
