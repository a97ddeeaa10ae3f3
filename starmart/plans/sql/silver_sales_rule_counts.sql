SELECT rule, CAST(violating_rows AS BIGINT) AS violating_rows FROM (
  SELECT 'valid_id' AS rule, count(*) FILTER (WHERE NOT ok_id) AS violating_rows FROM sales_checked
  UNION ALL SELECT 'valid_name', 0 UNION ALL SELECT 'valid_platform', 0
  UNION ALL SELECT 'valid_year', count(*) FILTER (WHERE NOT ok_year) FROM sales_checked
  UNION ALL SELECT 'valid_genre', 0 UNION ALL SELECT 'valid_publisher', 0
  UNION ALL SELECT 'valid_na_sales', count(*) FILTER (WHERE NOT ok_na) FROM sales_checked
  UNION ALL SELECT 'valid_eu_sales', count(*) FILTER (WHERE NOT ok_eu) FROM sales_checked
  UNION ALL SELECT 'valid_jp_sales', count(*) FILTER (WHERE NOT ok_jp) FROM sales_checked
  UNION ALL SELECT 'valid_other_sales', count(*) FILTER (WHERE NOT ok_other) FROM sales_checked
  UNION ALL SELECT 'valid_global_sales', count(*) FILTER (WHERE NOT ok_global) FROM sales_checked
) t
