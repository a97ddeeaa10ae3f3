, measured AS (
  SELECT DISTINCT id, game_id, calculated_at, value
  FROM popularity_records JOIN metric_names USING (popularity_type)
  WHERE column_name = 'want_to_play_score' AND value IS NOT NULL
)
, weekly AS (
  SELECT game_id, to_timestamp(floor(epoch(calculated_at) / 604800) * 604800) AS week, avg(value) AS score
  FROM measured GROUP BY ALL
)
, compared AS (
  SELECT *, lag(score) OVER (PARTITION BY game_id ORDER BY week) AS previous FROM weekly
)
, runs AS (
  SELECT *, count(*) FILTER (previous IS NULL OR score <= previous + abs(previous) * 1e-9)
    OVER (PARTITION BY game_id ORDER BY week) AS run
  FROM compared
)
SELECT game_id, min(week) AS start_week, max(week) AS end_week, CAST(count(*) - 1 AS INTEGER) AS rises,
       arg_min(score, week) AS start_score, arg_max(score, week) AS end_score
FROM runs GROUP BY game_id, run HAVING count(*) > 3
