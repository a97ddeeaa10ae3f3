SELECT CAST(CAST(floor(release_year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade, platform_name,
       count(*) AS title_count, CAST(sum(global_sales) AS BIGINT) AS total_sales
FROM dated_fact GROUP BY ALL
