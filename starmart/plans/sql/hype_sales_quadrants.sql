, med AS (SELECT quantile_cont(want_to_play_score, 0.5) AS mh, quantile_cont(global_sales, 0.5) AS ms FROM fact)
, q(hype_level, sales_level) AS (VALUES ('high', 'high'), ('high', 'low'), ('low', 'high'), ('low', 'low'))
, tagged AS (
  SELECT CASE WHEN want_to_play_score > mh THEN 'high' ELSE 'low' END AS hl,
         CASE WHEN global_sales > ms THEN 'high' ELSE 'low' END AS sl, global_sales
  FROM fact, med
)
SELECT q.hype_level, q.sales_level, count(t.global_sales) AS title_count,
       CAST(coalesce(sum(t.global_sales), 0) AS BIGINT) AS total_sales
FROM q LEFT JOIN tagged t ON t.hl = q.hype_level AND t.sl = q.sales_level
GROUP BY q.hype_level, q.sales_level
