SELECT id, name,
  100.0 * (rating - min(rating) OVER ()) / nullif(max(rating) OVER () - min(rating) OVER (), 0) AS rating_score,
  100.0 * (want_to_play_score - min(want_to_play_score) OVER ()) / nullif(max(want_to_play_score) OVER () - min(want_to_play_score) OVER (), 0) AS hype_score,
  100.0 * (played_score - min(played_score) OVER ()) / nullif(max(played_score) OVER () - min(played_score) OVER (), 0) AS engagement_score,
  100.0 * (total_reviews_score - min(total_reviews_score) OVER ()) / nullif(max(total_reviews_score) OVER () - min(total_reviews_score) OVER (), 0) AS reviews_score
FROM silver_catalog
