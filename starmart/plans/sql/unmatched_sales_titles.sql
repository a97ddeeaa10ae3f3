SELECT name, count(*) AS sales_rows, count(DISTINCT platform) AS platform_count, CAST(sum(global_sales) AS BIGINT) AS global_sales
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_catalog c WHERE c.name = s.name)
GROUP BY name
