, said AS (
  SELECT DISTINCT CAST(NULL AS TIMESTAMPTZ) AS valid_from, Rank, Name, Platform, Year, Genre, Publisher,
         NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
  FROM bronze_sales WHERE Rank IS NOT NULL
  UNION ALL
  SELECT landed_at, Rank, Name, Platform, Year, Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
  FROM (SELECT *, row_number() OVER (PARTITION BY Rank, landed_at ORDER BY file_name DESC, line_no DESC) AS rn
        FROM csv_good WHERE Rank IS NOT NULL) t
  WHERE rn = 1
), compared AS (
  SELECT *, row_number() OVER w AS place,
    lag(row(Name, Platform, Year, Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales)) OVER w AS before
  FROM said WINDOW w AS (PARTITION BY Rank ORDER BY valid_from NULLS FIRST)
)
SELECT Rank, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
  Name, Platform, Year, Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
FROM compared
WHERE place = 1 OR before IS DISTINCT FROM
  row(Name, Platform, Year, Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales)
WINDOW w AS (PARTITION BY Rank ORDER BY valid_from NULLS FIRST)
