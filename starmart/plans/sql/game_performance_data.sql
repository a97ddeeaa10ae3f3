, grouped AS (
  SELECT game_name, genre_name, publisher_name, platform_name, release_date,
         sum(global_sales) AS total_sales, max(rating) AS rating,
         max(want_to_play_score) AS hype, max(played_score) AS engagement
  FROM dated_fact GROUP BY ALL
), normed AS (
  SELECT *,
    100.0 * (total_sales - min(total_sales) OVER ()) / nullif(max(total_sales) OVER () - min(total_sales) OVER (), 0) AS s_n,
    100.0 * (rating - min(rating) OVER ()) / nullif(max(rating) OVER () - min(rating) OVER (), 0) AS r_n,
    100.0 * (hype - min(hype) OVER ()) / nullif(max(hype) OVER () - min(hype) OVER (), 0) AS h_n,
    100.0 * (engagement - min(engagement) OVER ()) / nullif(max(engagement) OVER () - min(engagement) OVER (), 0) AS e_n
  FROM grouped
)
SELECT game_name, genre_name, publisher_name, platform_name, CAST(year(release_date) AS INTEGER) AS release_year,
  CAST(round(CAST(CAST(total_sales / 1000000.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS total_sales_millions,
  CAST(round(CAST(CAST(CAST(s_n AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) + 0.0 AS commercial_score,
  CAST(round(CAST(CAST(CAST(r_n AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) + 0.0 AS quality_score,
  CAST(round(CAST(CAST(CAST(h_n AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) + 0.0 AS pre_launch_hype,
  CAST(round(CAST(CAST(CAST(e_n AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) + 0.0 AS player_engagement,
  CAST(round(CAST(CAST(CAST(r_n - s_n AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) + 0.0 AS quality_gap
FROM normed
ORDER BY quality_gap DESC NULLS LAST
