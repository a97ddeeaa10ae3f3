, g AS (SELECT game_id, count(DISTINCT id) AS record_count FROM popularity_records GROUP BY game_id)
, r AS (SELECT *, row_number() OVER (ORDER BY record_count DESC, game_id ASC) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS measure_rank, game_id, record_count,
       100.0 * record_count / (SELECT count(DISTINCT id) FROM popularity_records) AS share_pct
FROM r WHERE rk <= 10
