SELECT stage, CAST(record_count AS BIGINT) AS record_count, CAST(rated_count AS BIGINT) AS rated_count,
       CAST(round(CAST(CAST(100.0 * rated_count / nullif(record_count, 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS rated_pct
FROM (
  SELECT 'matched' AS stage, count(*) AS record_count, count(total_rating) AS rated_count FROM catalog_name_match
  UNION ALL
  SELECT 'deduplicated', count(*), count(total_rating) FROM catalog_best_record
) t
