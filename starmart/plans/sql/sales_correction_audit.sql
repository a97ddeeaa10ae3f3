, latest AS (
  SELECT Rank, arg_max(Global_Sales, (landed_at, file_name, line_no)) AS new_global_sales, count(*) AS restatements
  FROM csv_good WHERE Rank IS NOT NULL GROUP BY Rank
)
, old AS (SELECT Rank, max(Global_Sales) AS old_global_sales FROM bronze_sales WHERE Rank IS NOT NULL GROUP BY Rank)
SELECT old.Rank, old.old_global_sales, latest.new_global_sales,
       latest.new_global_sales - old.old_global_sales AS global_change, latest.restatements
FROM old JOIN latest ON old.Rank = latest.Rank
