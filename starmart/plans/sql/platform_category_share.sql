SELECT platform_category, manufacturer, count(*) AS title_count, CAST(sum(global_sales) AS BIGINT) AS total_sales,
       100.0 * sum(global_sales) / nullif(sum(sum(global_sales)) OVER (), 0) AS sales_share
FROM fact GROUP BY platform_category, manufacturer
