WITH
bronze_sales AS (
  SELECT Rank,
         CASE WHEN Name <> 'N/A' THEN Name END AS Name,
         CASE WHEN Platform <> 'N/A' THEN Platform END AS Platform,
         CASE WHEN lower(CAST(Year AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Year END AS Year,
         CASE WHEN Genre <> 'N/A' THEN Genre END AS Genre,
         CASE WHEN Publisher <> 'N/A' THEN Publisher END AS Publisher,
         CASE WHEN lower(CAST(NA_Sales AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE NA_Sales END AS NA_Sales,
         CASE WHEN lower(CAST(EU_Sales AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE EU_Sales END AS EU_Sales,
         CASE WHEN lower(CAST(JP_Sales AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE JP_Sales END AS JP_Sales,
         CASE WHEN lower(CAST(Other_Sales AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Other_Sales END AS Other_Sales,
         CASE WHEN lower(CAST(Global_Sales AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Global_Sales END AS Global_Sales
  FROM title_sales
),
sales_candidates AS (
  SELECT Rank AS id, Name AS name, Platform AS platform, Year AS year, Genre AS genre, Publisher AS publisher,
         TRY_CAST(trunc(NA_Sales * 1000000.0) AS BIGINT) AS na_sales,
         TRY_CAST(trunc(EU_Sales * 1000000.0) AS BIGINT) AS eu_sales,
         TRY_CAST(trunc(JP_Sales * 1000000.0) AS BIGINT) AS jp_sales,
         TRY_CAST(trunc(Other_Sales * 1000000.0) AS BIGINT) AS other_sales,
         TRY_CAST(trunc(Global_Sales * 1000000.0) AS BIGINT) AS global_sales
  FROM bronze_sales
  WHERE Global_Sales >= 1
),
sales_checked AS (
  SELECT *,
         coalesce(id > 0, false) AS ok_id,
         coalesce(year >= 1000 AND year <= 9999 AND year = floor(year), false) AS ok_year,
         coalesce(na_sales >= 0, false) AS ok_na,
         coalesce(eu_sales >= 0, false) AS ok_eu,
         coalesce(jp_sales >= 0, false) AS ok_jp,
         coalesce(other_sales >= 0, false) AS ok_other,
         coalesce(global_sales >= 0, false) AS ok_global
  FROM sales_candidates
),
silver_sales AS (
  SELECT id, name, platform, year, genre, publisher, na_sales, eu_sales, jp_sales, other_sales, global_sales
  FROM sales_checked
  WHERE ok_id AND ok_year AND ok_na AND ok_eu AND ok_jp AND ok_other AND ok_global
),
sold_names AS (
  SELECT DISTINCT name FROM silver_sales WHERE name IS NOT NULL
),
catalog_name_match AS (
  SELECT c.* FROM catalog_records c WHERE c.name IN (SELECT name FROM sold_names)
),
catalog_best_record AS (
  SELECT id, name, first_release_date, total_rating, total_rating_count FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name
      ORDER BY (total_rating IS NULL), (first_release_date IS NULL), first_release_date, id) AS rn
    FROM catalog_name_match) t
  WHERE rn = 1
),
metric_names AS (
  SELECT t.popularity_type,
         lower(coalesce(replace(pt.name, ' ', '_'), CAST(t.popularity_type AS VARCHAR)) || '_score') AS column_name
  FROM (SELECT popularity_type FROM popularity_records UNION SELECT id FROM popularity_types) t
  LEFT JOIN popularity_types pt ON pt.id = t.popularity_type
),
popularity_for_titles AS (
  SELECT p.* FROM popularity_records p WHERE p.game_id IN (SELECT id FROM catalog_best_record)
),
popularity_cells AS (
  SELECT game_id, popularity_type, arg_min(value, id) AS value
  FROM popularity_for_titles WHERE value IS NOT NULL
  GROUP BY game_id, popularity_type
),
popularity_wide AS (
  SELECT game_id,
         max(value) FILTER (WHERE popularity_type = 11) AS visits_score,
         max(value) FILTER (WHERE popularity_type = 12) AS want_to_play_score,
         max(value) FILTER (WHERE popularity_type = 13) AS playing_score,
         max(value) FILTER (WHERE popularity_type = 14) AS played_score,
         max(value) FILTER (WHERE popularity_type = 15) AS negative_reviews_score,
         max(value) FILTER (WHERE popularity_type = 16) AS total_reviews_score,
         max(value) FILTER (WHERE popularity_type = 17) AS global_top_sellers_score,
         max(value) FILTER (WHERE popularity_type = 18) AS wishlist_adds_score,
         max(value) FILTER (WHERE popularity_type = 34) AS "34_score"
  FROM popularity_cells
  GROUP BY game_id
),
bronze_catalog AS (
  SELECT b.id, b.name, b.first_release_date, b.total_rating AS rating, b.total_rating_count AS rating_count,
         w.game_id, w.visits_score, w.want_to_play_score, w.playing_score, w.played_score,
         w.negative_reviews_score, w.total_reviews_score, w.global_top_sellers_score, w.wishlist_adds_score,
         w."34_score"
  FROM catalog_best_record b LEFT JOIN popularity_wide w ON b.id = w.game_id
),
silver_catalog AS (
  SELECT id, name,
         DATE '1970-01-01' + CAST(floor(first_release_date / 86400) AS INTEGER) AS release_date,
         coalesce(rating, 0.0) AS rating,
         CAST(coalesce(rating_count, 0) AS INTEGER) AS rating_count,
         game_id,
         coalesce(want_to_play_score * 10000000.0, 0.0) AS want_to_play_score,
         coalesce(played_score * 10000000.0, 0.0) AS played_score,
         coalesce(total_reviews_score, 0.0) AS total_reviews_score,
         wishlist_adds_score
  FROM bronze_catalog
),
release_bounds AS (
  SELECT min(release_date) AS min_release_date, max(release_date) AS max_release_date FROM silver_catalog
),
calendar AS (
  SELECT CAST(d AS DATE) AS full_date
  FROM release_bounds, range(CAST(min_release_date AS TIMESTAMP), CAST(max_release_date AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
  WHERE min_release_date IS NOT NULL
),
platforms AS (
  SELECT DISTINCT platform AS platform_name,
    CASE WHEN platform IN ('Wii','NES','SNES','N64','GC','WiiU','PS3','PS2','PS4','PS','PSV','X360','XB','XOne','GEN','DC','SAT','SCD') THEN 'Console'
         WHEN platform IN ('GB','DS','GBA','3DS','PSP') THEN 'Handheld'
         WHEN platform = 'PC' THEN 'PC' ELSE 'Other' END AS platform_category,
    CASE WHEN platform IN ('Wii','NES','SNES','N64','GC','WiiU','GB','DS','GBA','3DS') THEN 'Nintendo'
         WHEN platform IN ('PS3','PS2','PS4','PS','PSV','PSP') THEN 'Sony'
         WHEN platform IN ('X360','XB','XOne') THEN 'Microsoft'
         WHEN platform IN ('GEN','DC','SAT','SCD') THEN 'Sega' ELSE 'Other' END AS manufacturer
  FROM silver_sales
),
fact AS (
  SELECT s.name AS game_name, s.platform AS platform_name, s.genre AS genre_name, s.publisher AS publisher_name,
         c.release_date, s.na_sales, s.eu_sales, s.jp_sales, s.other_sales, s.global_sales,
         c.rating, c.rating_count, c.want_to_play_score, c.played_score, c.total_reviews_score,
         p.platform_category, p.manufacturer
  FROM silver_sales s
  JOIN silver_catalog c ON s.name = c.name
  JOIN platforms p ON s.platform = p.platform_name
  WHERE s.genre IS NOT NULL AND s.publisher IS NOT NULL
),
dated_fact AS (
  SELECT *, CAST(year(release_date) AS INTEGER) AS release_year FROM fact WHERE release_date IS NOT NULL
),
csv_cleaned AS (
  SELECT file_name, line_no, landed_at,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line
  FROM sales_csv_lines
),
csv_split AS (
  SELECT file_name, line_no, landed_at, line,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS grammar_ok,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1),
                        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS v
  FROM csv_cleaned
  WHERE line_no <> 1 AND line <> ''
),
csv_fields AS (
  SELECT file_name, line_no, landed_at, line, grammar_ok AND len(v) = 11 AS shape_ok,
         v[1] AS f_rank,
         CASE WHEN v[2] IN ('', 'N/A') THEN NULL ELSE v[2] END AS f_name,
         CASE WHEN v[3] IN ('', 'N/A') THEN NULL ELSE v[3] END AS f_platform,
         CASE WHEN v[4] IN ('', 'N/A') THEN NULL ELSE v[4] END AS f_year,
         CASE WHEN v[5] IN ('', 'N/A') THEN NULL ELSE v[5] END AS f_genre,
         CASE WHEN v[6] IN ('', 'N/A') THEN NULL ELSE v[6] END AS f_publisher,
         CASE WHEN v[7] IN ('', 'N/A') THEN NULL ELSE v[7] END AS f_na,
         CASE WHEN v[8] IN ('', 'N/A') THEN NULL ELSE v[8] END AS f_eu,
         CASE WHEN v[9] IN ('', 'N/A') THEN NULL ELSE v[9] END AS f_jp,
         CASE WHEN v[10] IN ('', 'N/A') THEN NULL ELSE v[10] END AS f_other,
         CASE WHEN v[11] IN ('', 'N/A') THEN NULL ELSE v[11] END AS f_global
  FROM csv_split
),
csv_classified AS (
  SELECT *,
    CASE WHEN NOT shape_ok THEN 'field_count'
         WHEN NOT (coalesce(regexp_full_match(f_rank, '[+-]?[0-9]+'), false) AND TRY_CAST(f_rank AS BIGINT) IS NOT NULL)
           OR NOT coalesce(regexp_full_match(f_year, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'), true)
           OR NOT coalesce(regexp_full_match(f_na, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'), true)
           OR NOT coalesce(regexp_full_match(f_eu, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'), true)
           OR NOT coalesce(regexp_full_match(f_jp, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'), true)
           OR NOT coalesce(regexp_full_match(f_other, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'), true)
           OR NOT coalesce(regexp_full_match(f_global, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'), true)
         THEN 'bad_number' END AS reason
  FROM csv_fields
),
csv_good AS (
  SELECT file_name, line_no, landed_at, CAST(f_rank AS BIGINT) AS Rank, f_name AS Name, f_platform AS Platform,
         CAST(f_year AS DOUBLE) AS Year, f_genre AS Genre, f_publisher AS Publisher,
         CAST(f_na AS DOUBLE) AS NA_Sales, CAST(f_eu AS DOUBLE) AS EU_Sales, CAST(f_jp AS DOUBLE) AS JP_Sales,
         CAST(f_other AS DOUBLE) AS Other_Sales, CAST(f_global AS DOUBLE) AS Global_Sales
  FROM csv_classified WHERE reason IS NULL
),
regions(region, ord) AS (
  VALUES ('North America', 1), ('Europe', 2), ('Japan', 3), ('Other', 4)
),
