, u AS (SELECT DISTINCT id, game_id, calculated_at FROM popularity_records)
, w AS (
  SELECT to_timestamp(floor(epoch(calculated_at) / 604800) * 604800) AS window_start, game_id, count(*) AS record_count
  FROM u GROUP BY ALL
)
, r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY record_count DESC, game_id ASC) AS rk FROM w)
SELECT window_start, CAST(rk AS INTEGER) AS game_rank, game_id, record_count FROM r WHERE rk <= 5
