SELECT game_name, platform_name, genre_name, publisher_name,
       CAST(strftime(release_date, '%Y%m%d') AS INTEGER) AS release_date_key,
       na_sales, eu_sales, jp_sales, other_sales, global_sales,
       rating, rating_count, want_to_play_score, played_score, total_reviews_score
FROM fact
