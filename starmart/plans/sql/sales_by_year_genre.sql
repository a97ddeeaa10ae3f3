SELECT release_year, genre_name, count(*) AS title_count, CAST(sum(global_sales) AS BIGINT) AS total_sales
FROM dated_fact GROUP BY release_year, genre_name
