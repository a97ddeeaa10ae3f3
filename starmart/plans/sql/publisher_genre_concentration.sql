, p AS (SELECT genre_name, publisher_name, sum(global_sales) AS ps FROM fact GROUP BY ALL)
, g AS (SELECT *, sum(ps) OVER (PARTITION BY genre_name) AS gs FROM p)
SELECT genre_name, count(*) AS publisher_count,
       sum(power(100.0 * ps / nullif(gs, 0), 2)) AS hhi,
       arg_min(publisher_name, (-ps, publisher_name)) AS top_publisher,
       100.0 * max(ps) / nullif(max(gs), 0) AS top_share
FROM g GROUP BY genre_name
