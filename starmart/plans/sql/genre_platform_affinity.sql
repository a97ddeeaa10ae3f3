, p AS (SELECT genre_name, platform_name, sum(global_sales) AS s FROM fact GROUP BY ALL)
, g AS (SELECT genre_name, sum(s) AS gs FROM p GROUP BY genre_name)
, q AS (SELECT platform_name, sum(s) AS ps FROM p GROUP BY platform_name)
, t AS (SELECT sum(s) AS ts FROM p)
SELECT p.genre_name, p.platform_name, CAST(p.s AS BIGINT) AS sales,
       100.0 * p.s / nullif(g.gs, 0) AS share_in_genre,
       100.0 * q.ps / nullif(t.ts, 0) AS share_overall,
       100.0 * (100.0 * p.s / nullif(g.gs, 0)) / nullif(100.0 * q.ps / nullif(t.ts, 0), 0) AS affinity_index
FROM p JOIN g USING (genre_name) JOIN q USING (platform_name), t
