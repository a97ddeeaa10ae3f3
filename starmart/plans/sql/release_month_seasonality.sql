SELECT CAST(month(release_date) AS INTEGER) AS month, strftime(release_date, '%b') AS month_name,
       count(*) AS title_count, CAST(sum(global_sales) AS BIGINT) AS total_sales,
       CAST(sum(global_sales) AS DOUBLE) / count(*) AS avg_sales
FROM dated_fact GROUP BY ALL
