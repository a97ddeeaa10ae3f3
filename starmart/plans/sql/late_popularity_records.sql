, u AS (SELECT DISTINCT id, game_id, popularity_type, calculated_at FROM popularity_records)
, w AS (SELECT *, max(calculated_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM u)
SELECT id, game_id, popularity_type, calculated_at,
       CAST(floor((epoch_us(prior_max) - epoch_us(calculated_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM w WHERE calculated_at < prior_max - INTERVAL 24 HOUR
