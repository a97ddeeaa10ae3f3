, interest AS (
  SELECT DISTINCT p.id, p.game_id, m.column_name AS metric, epoch_us(p.calculated_at) AS moment, p.value * 10000000.0 AS score
  FROM popularity_for_titles p JOIN metric_names m USING (popularity_type)
  WHERE p.value IS NOT NULL AND m.column_name IN ('want_to_play_score', 'played_score')
), centred AS (
  SELECT *, CAST(moment - min(moment) OVER (PARTITION BY game_id, metric) AS DOUBLE) AS elapsed FROM interest
)
SELECT c.game_id, any_value(b.name) AS name, c.metric, count(*) AS measurement_count, avg(score) AS mean_score,
  CASE WHEN max(elapsed) > 0 THEN regr_slope(score, elapsed) * 86400000000.0 END AS trend_per_day
FROM centred c JOIN catalog_best_record b ON b.id = c.game_id
GROUP BY c.game_id, c.metric
