, scores AS (
  SELECT id, name,
    coalesce(100.0 * (rating - min(rating) OVER ()) / nullif(max(rating) OVER () - min(rating) OVER (), 0), 0) AS x,
    coalesce(100.0 * (want_to_play_score - min(want_to_play_score) OVER ())
      / nullif(max(want_to_play_score) OVER () - min(want_to_play_score) OVER (), 0), 0) AS y,
    coalesce(100.0 * (played_score - min(played_score) OVER ())
      / nullif(max(played_score) OVER () - min(played_score) OVER (), 0), 0) AS z
  FROM silver_catalog
), titles AS (
  SELECT f.genre_name, f.game_name, x, y, z, sum(f.global_sales) AS sales
  FROM fact f JOIN scores s ON s.name = f.game_name
  WHERE s.id IN (SELECT id FROM bronze_catalog
                 WHERE rating IS NOT NULL AND want_to_play_score IS NOT NULL AND played_score IS NOT NULL)
  GROUP BY ALL
), pairs AS (
  SELECT a.genre_name, a.game_name, b.game_name AS peer_name, b.sales AS peer_sales,
    sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS distance
  FROM titles a JOIN titles b ON a.genre_name = b.genre_name AND a.game_name <> b.game_name
)
SELECT genre_name, game_name, CAST(peer_rank AS INTEGER) AS peer_rank, peer_name, distance, CAST(peer_sales AS BIGINT) AS peer_sales
FROM (SELECT *, row_number() OVER (PARTITION BY genre_name, game_name ORDER BY distance, encode(peer_name)) AS peer_rank FROM pairs) t
WHERE peer_rank <= 5
