, g AS (SELECT game_name, count(DISTINCT platform_name) AS platforms, count(*) AS rows_, sum(global_sales) AS sales FROM fact GROUP BY game_name)
SELECT CASE WHEN platforms = 1 THEN 'exclusive' ELSE 'multiplatform' END AS release_class,
       count(*) AS game_count, CAST(sum(rows_) AS BIGINT) AS fact_rows, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sales_per_game
FROM g GROUP BY ALL
