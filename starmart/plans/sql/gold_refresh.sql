SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'bronze_sales' AS table_name, (SELECT count(*) FROM bronze_sales) AS row_count
  UNION ALL SELECT 'silver_sales', (SELECT count(*) FROM silver_sales)
  UNION ALL SELECT 'bronze_catalog', (SELECT count(*) FROM bronze_catalog)
  UNION ALL SELECT 'silver_catalog', (SELECT count(*) FROM silver_catalog)
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM calendar)
  UNION ALL SELECT 'dim_platform', (SELECT count(*) FROM (SELECT DISTINCT platform FROM silver_sales) d)
  UNION ALL SELECT 'dim_genre', (SELECT count(*) FROM (SELECT DISTINCT genre FROM silver_sales) d)
  UNION ALL SELECT 'dim_publisher', (SELECT count(*) FROM (SELECT DISTINCT publisher FROM silver_sales) d)
  UNION ALL SELECT 'dim_game', (SELECT count(*) FROM (SELECT DISTINCT name FROM silver_sales) d)
  UNION ALL SELECT 'fact_game_stats', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'game_performance_data',
    (SELECT count(*) FROM (SELECT DISTINCT game_name, genre_name, publisher_name, platform_name, release_date FROM dated_fact) d)
) t
