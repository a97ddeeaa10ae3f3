, t AS (SELECT genre_name, game_name, CAST(sum(global_sales) AS BIGINT) AS total_sales FROM fact GROUP BY ALL)
, r AS (SELECT *, row_number() OVER (PARTITION BY genre_name ORDER BY total_sales DESC, game_name COLLATE "binary" ASC) AS rk FROM t)
SELECT genre_name, CAST(rk AS INTEGER) AS sales_rank, game_name, total_sales FROM r WHERE rk <= 10
