, interest AS (
  SELECT DISTINCT p.id, p.game_id, m.column_name AS metric, p.calculated_at, p.value * 10000000.0 AS score
  FROM popularity_for_titles p JOIN metric_names m USING (popularity_type)
  WHERE p.value IS NOT NULL AND m.column_name IN ('want_to_play_score', 'played_score')
), wanted AS (
  SELECT game_id, calculated_at, max_by({'id': id, 'score': score}, id) AS last
  FROM interest WHERE metric = 'want_to_play_score' GROUP BY ALL
)
SELECT p.id AS played_id, p.game_id, p.calculated_at AS played_at, p.score AS played_score,
  w.last.id AS wanted_id, w.calculated_at AS wanted_at, w.last.score AS want_to_play_score
FROM (SELECT * FROM interest WHERE metric = 'played_score') p
ASOF LEFT JOIN wanted w ON p.game_id = w.game_id AND p.calculated_at > w.calculated_at
