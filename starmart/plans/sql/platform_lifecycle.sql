, r AS (SELECT DISTINCT id, platform AS platform_name, CAST(year AS INTEGER) AS release_year, global_sales
           FROM silver_sales WHERE year IS NOT NULL AND platform IS NOT NULL)
, y AS (SELECT platform_name, release_year, count(*) AS title_count, CAST(sum(global_sales) AS BIGINT) AS total_sales
        FROM r GROUP BY ALL)
SELECT platform_name, min(release_year) OVER (PARTITION BY platform_name) AS launch_year, release_year,
       release_year - min(release_year) OVER (PARTITION BY platform_name) AS years_since_launch, title_count, total_sales
FROM y
