, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Rank ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM csv_good WHERE Rank IS NOT NULL) t
  WHERE rn = 1
)
SELECT Rank, Name, Platform, Year, Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales FROM latest
UNION ALL
SELECT DISTINCT Rank, Name, Platform, Year, Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
FROM bronze_sales b WHERE Rank IS NOT NULL AND Rank NOT IN (SELECT Rank FROM latest)
