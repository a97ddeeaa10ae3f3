SELECT rule, CAST(violating_rows AS BIGINT) AS violating_rows FROM (
  SELECT 'valid_id' AS rule, count(*) FILTER (WHERE NOT coalesce(id > 0, false)) AS violating_rows FROM silver_catalog
  UNION ALL SELECT 'valid_name', count(*) FILTER (WHERE name IS NULL) FROM silver_catalog
  UNION ALL SELECT 'valid_rating', count(*) FILTER (WHERE NOT coalesce(rating >= 0, false)) FROM silver_catalog
  UNION ALL SELECT 'valid_rating_count', count(*) FILTER (WHERE NOT coalesce(rating_count >= 0, false)) FROM silver_catalog
  UNION ALL SELECT 'valid_want_to_play_score', count(*) FILTER (WHERE NOT coalesce(want_to_play_score >= 0, false)) FROM silver_catalog
  UNION ALL SELECT 'valid_played_score', count(*) FILTER (WHERE NOT coalesce(played_score >= 0, false)) FROM silver_catalog
  UNION ALL SELECT 'valid_total_reviews_score', count(*) FILTER (WHERE NOT coalesce(total_reviews_score >= 0, false)) FROM silver_catalog
) t
