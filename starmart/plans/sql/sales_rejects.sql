SELECT id, name,
       list_sort(list_filter([
         CASE WHEN NOT ok_id THEN 'valid_id' END, CASE WHEN NOT ok_year THEN 'valid_year' END,
         CASE WHEN NOT ok_na THEN 'valid_na_sales' END, CASE WHEN NOT ok_eu THEN 'valid_eu_sales' END,
         CASE WHEN NOT ok_jp THEN 'valid_jp_sales' END, CASE WHEN NOT ok_other THEN 'valid_other_sales' END,
         CASE WHEN NOT ok_global THEN 'valid_global_sales' END], lambda x: x IS NOT NULL)) AS failed_rules
FROM sales_checked
WHERE NOT (ok_id AND ok_year AND ok_na AND ok_eu AND ok_jp AND ok_other AND ok_global)
