SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(row_count - distinct_rows AS BIGINT) AS repeated_rows FROM (
  SELECT 'title_sales' AS table_name, (SELECT count(*) FROM title_sales) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM title_sales) d) AS distinct_rows
  UNION ALL SELECT 'catalog_records', (SELECT count(*) FROM catalog_records), (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_records) d)
  UNION ALL SELECT 'popularity_records', (SELECT count(*) FROM popularity_records), (SELECT count(*) FROM (SELECT DISTINCT * FROM popularity_records) d)
  UNION ALL SELECT 'popularity_types', (SELECT count(*) FROM popularity_types), (SELECT count(*) FROM (SELECT DISTINCT * FROM popularity_types) d)
  UNION ALL SELECT 'sales_csv_lines', (SELECT count(*) FROM sales_csv_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_csv_lines) d)
) t
