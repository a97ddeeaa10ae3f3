, titles AS (
  SELECT game_name, min(release_date) AS release_date, sum(global_sales) AS total_sales,
    regexp_replace(trim(split_part(game_name, ':', 1), ' '), '([^ ]) +([0-9]+|[IVX]+)$', '\1') AS series_name
  FROM dated_fact GROUP BY game_name
), placed AS (
  SELECT *, row_number() OVER w AS installment, lag(total_sales) OVER w AS previous_sales,
    count(*) OVER (PARTITION BY series_name) AS n
  FROM titles WINDOW w AS (PARTITION BY series_name ORDER BY release_date, encode(game_name))
)
SELECT series_name, CAST(installment AS INTEGER) AS installment, game_name, release_date,
  CAST(total_sales AS BIGINT) AS total_sales, CAST(previous_sales AS BIGINT) AS previous_sales,
  100.0 * (total_sales - previous_sales) / previous_sales AS growth_pct
FROM placed WHERE n > 1
