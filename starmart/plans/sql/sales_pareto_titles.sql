, t AS (SELECT genre_name, game_name, sum(global_sales) AS s FROM fact GROUP BY ALL)
, c AS (
  SELECT genre_name, s,
         sum(s) OVER (PARTITION BY genre_name ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         row_number() OVER (PARTITION BY genre_name ORDER BY s DESC) AS k,
         sum(s) OVER (PARTITION BY genre_name) AS total,
         count(*) OVER (PARTITION BY genre_name) AS n
  FROM t
)
SELECT genre_name, max(n) AS game_count,
       CAST(CASE WHEN max(total) = 0 THEN 0 ELSE min(k) FILTER (WHERE run * 100 >= total * 80) END AS BIGINT) AS titles_for_80pct,
       100.0 * CASE WHEN max(total) = 0 THEN 0 ELSE min(k) FILTER (WHERE run * 100 >= total * 80) END / max(n) AS title_share
FROM c GROUP BY genre_name
