, c AS (
  SELECT count(*) AS titles, count(visits_score) AS c11, count(want_to_play_score) AS c12, count(playing_score) AS c13,
         count(played_score) AS c14, count(negative_reviews_score) AS c15, count(total_reviews_score) AS c16,
         count(global_top_sellers_score) AS c17, count(wishlist_adds_score) AS c18, count("34_score") AS c34
  FROM bronze_catalog
)
SELECT column_name, titles, with_value, 100.0 * with_value / nullif(titles, 0) AS coverage_pct FROM (
  SELECT 'visits_score' AS column_name, titles, c11 AS with_value FROM c
  UNION ALL SELECT 'want_to_play_score', titles, c12 FROM c
  UNION ALL SELECT 'playing_score', titles, c13 FROM c
  UNION ALL SELECT 'played_score', titles, c14 FROM c
  UNION ALL SELECT 'negative_reviews_score', titles, c15 FROM c
  UNION ALL SELECT 'total_reviews_score', titles, c16 FROM c
  UNION ALL SELECT 'global_top_sellers_score', titles, c17 FROM c
  UNION ALL SELECT 'wishlist_adds_score', titles, c18 FROM c
  UNION ALL SELECT '34_score', titles, c34 FROM c
) t
