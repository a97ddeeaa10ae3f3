, c AS (SELECT * FROM title_sales)
SELECT column_name, row_count, null_count, nan_count, na_token_count FROM (
  SELECT 'Rank' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE Rank IS NULL) AS null_count, 0 AS nan_count, 0 AS na_token_count FROM c
  UNION ALL SELECT 'Name', count(*), count(*) FILTER (WHERE Name IS NULL), 0, count(*) FILTER (WHERE Name = 'N/A') FROM c
  UNION ALL SELECT 'Platform', count(*), count(*) FILTER (WHERE Platform IS NULL), 0, count(*) FILTER (WHERE Platform = 'N/A') FROM c
  UNION ALL SELECT 'Year', count(*), count(*) FILTER (WHERE Year IS NULL), count(*) FILTER (WHERE lower(CAST(Year AS VARCHAR)) LIKE '%nan%'), 0 FROM c
  UNION ALL SELECT 'Genre', count(*), count(*) FILTER (WHERE Genre IS NULL), 0, count(*) FILTER (WHERE Genre = 'N/A') FROM c
  UNION ALL SELECT 'Publisher', count(*), count(*) FILTER (WHERE Publisher IS NULL), 0, count(*) FILTER (WHERE Publisher = 'N/A') FROM c
  UNION ALL SELECT 'NA_Sales', count(*), count(*) FILTER (WHERE NA_Sales IS NULL), count(*) FILTER (WHERE lower(CAST(NA_Sales AS VARCHAR)) LIKE '%nan%'), 0 FROM c
  UNION ALL SELECT 'EU_Sales', count(*), count(*) FILTER (WHERE EU_Sales IS NULL), count(*) FILTER (WHERE lower(CAST(EU_Sales AS VARCHAR)) LIKE '%nan%'), 0 FROM c
  UNION ALL SELECT 'JP_Sales', count(*), count(*) FILTER (WHERE JP_Sales IS NULL), count(*) FILTER (WHERE lower(CAST(JP_Sales AS VARCHAR)) LIKE '%nan%'), 0 FROM c
  UNION ALL SELECT 'Other_Sales', count(*), count(*) FILTER (WHERE Other_Sales IS NULL), count(*) FILTER (WHERE lower(CAST(Other_Sales AS VARCHAR)) LIKE '%nan%'), 0 FROM c
  UNION ALL SELECT 'Global_Sales', count(*), count(*) FILTER (WHERE Global_Sales IS NULL), count(*) FILTER (WHERE lower(CAST(Global_Sales AS VARCHAR)) LIKE '%nan%'), 0 FROM c
) t
