-- 0-100 scores per title, platform and release, over whatever the star schema holds when it is read.
WITH releases AS (
  SELECT g.game_name, n.genre_name, c.publisher_name, p.platform_name, d.full_date,
         sum(f.global_sales) AS total_sales, max(f.rating) AS rating,
         max(f.want_to_play_score) AS hype, max(f.played_score) AS engagement
  FROM {database}.fact_game_stats f
  JOIN {database}.dim_game g ON f.game_key = g.game_key
  JOIN {database}.dim_genre n ON f.genre_key = n.genre_key
  JOIN {database}.dim_publisher c ON f.publisher_key = c.publisher_key
  JOIN {database}.dim_platform p ON f.platform_key = p.platform_key
  JOIN {database}.dim_date d ON f.release_date_key = d.date_key
  GROUP BY ALL
), bounded AS (
  SELECT *, (
    SELECT named_struct(
      'sales', min(total_sales), 'sales_range', nullif(max(total_sales) - min(total_sales), 0),
      'rating', min(rating), 'rating_range', nullif(max(rating) - min(rating), 0),
      'hype', min(hype), 'hype_range', nullif(max(hype) - min(hype), 0),
      'engagement', min(engagement), 'engagement_range', nullif(max(engagement) - min(engagement), 0))
    FROM releases) AS least
  FROM releases
), scaled AS (
  SELECT *,
    100D * (total_sales - least.sales) / least.sales_range AS sales_norm,
    100D * (rating - least.rating) / least.rating_range AS rating_norm,
    100D * (hype - least.hype) / least.hype_range AS hype_norm,
    100D * (engagement - least.engagement) / least.engagement_range AS engagement_norm
  FROM bounded
)
SELECT game_name, genre_name, publisher_name, platform_name, year(full_date) AS release_year,
  round(total_sales / 1000000D, 2) AS total_sales_millions,
  round(sales_norm, 1) AS commercial_score,
  round(rating_norm, 1) AS quality_score,
  round(hype_norm, 1) AS pre_launch_hype,
  round(engagement_norm, 1) AS player_engagement,
  round(rating_norm - sales_norm, 1) AS quality_gap
FROM scaled
ORDER BY quality_gap DESC NULLS LAST
