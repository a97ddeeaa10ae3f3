SELECT CASE grouping(genre_name, platform_name) WHEN 0 THEN 'genre_platform' WHEN 1 THEN 'genre' ELSE 'total' END AS level,
       genre_name, platform_name, count(*) AS title_count, CAST(sum(global_sales) AS BIGINT) AS total_sales
FROM fact GROUP BY ROLLUP (genre_name, platform_name)
