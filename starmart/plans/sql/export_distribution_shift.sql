, figures(measure) AS (VALUES ('NA_Sales'), ('EU_Sales'), ('JP_Sales'), ('Other_Sales'), ('Global_Sales'))
, landed AS (
  SELECT file_name, measure, CASE measure WHEN 'NA_Sales' THEN NA_Sales WHEN 'EU_Sales' THEN EU_Sales
    WHEN 'JP_Sales' THEN JP_Sales WHEN 'Other_Sales' THEN Other_Sales ELSE Global_Sales END AS value
  FROM csv_good, figures
)
, stored AS (
  SELECT measure, CASE measure WHEN 'NA_Sales' THEN NA_Sales WHEN 'EU_Sales' THEN EU_Sales
    WHEN 'JP_Sales' THEN JP_Sales WHEN 'Other_Sales' THEN Other_Sales ELSE Global_Sales END AS value
  FROM (SELECT DISTINCT ON (Rank) * FROM bronze_sales), figures
)
, both_sides AS (
  SELECT file_name, measure, value, 1 AS landed, 0 AS stored FROM landed
  UNION ALL
  SELECT file_name, measure, value, 0, 1 FROM (SELECT DISTINCT file_name FROM landed), stored
)
, steps AS (
  SELECT file_name, measure, value,
         sum(landed) OVER (PARTITION BY file_name, measure ORDER BY value) AS landed_up_to,
         sum(stored) OVER (PARTITION BY file_name, measure ORDER BY value) AS stored_up_to,
         sum(landed) OVER (PARTITION BY file_name, measure) AS n,
         sum(stored) OVER (PARTITION BY file_name, measure) AS m
  FROM both_sides WHERE value IS NOT NULL
)
, tested AS (
  SELECT file_name, measure, max(abs(landed_up_to / nullif(n, 0) - stored_up_to / nullif(m, 0))) AS statistic
  FROM steps GROUP BY ALL
)
, sizes AS (
  SELECT file_name, measure, count(value) FILTER (landed = 1) AS file_count, count(value) FILTER (stored = 1) AS stored_count
  FROM both_sides GROUP BY ALL
)
SELECT file_name, measure, file_count, stored_count, statistic,
       statistic > sqrt(ln(200) * (file_count + stored_count) / nullif(2.0 * file_count * stored_count, 0)) AS shifted
FROM sizes LEFT JOIN tested USING (file_name, measure)
