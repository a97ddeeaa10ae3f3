SELECT name AS game_name, count(DISTINCT id) AS releases, count(DISTINCT platform) AS platform_count,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       CAST(max(year) AS INTEGER) - CAST(min(year) AS INTEGER) AS year_span
FROM silver_sales WHERE name IS NOT NULL GROUP BY name
