, m(metric) AS (VALUES ('want_to_play_score'), ('played_score'), ('total_reviews_score'))
, pairs AS (
  SELECT m.metric, CASE m.metric WHEN 'want_to_play_score' THEN want_to_play_score
                                 WHEN 'played_score' THEN played_score ELSE total_reviews_score END AS x,
         CAST(global_sales AS DOUBLE) AS y
  FROM fact, m
)
SELECT metric, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
             AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r
FROM pairs GROUP BY metric
