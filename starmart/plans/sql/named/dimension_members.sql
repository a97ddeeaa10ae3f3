SELECT 'game' AS dimension, name AS member FROM (SELECT DISTINCT name FROM silver_sales) d
UNION ALL SELECT 'platform', platform FROM (SELECT DISTINCT platform FROM silver_sales) d
UNION ALL SELECT 'genre', genre FROM (SELECT DISTINCT genre FROM silver_sales) d
UNION ALL SELECT 'publisher', publisher FROM (SELECT DISTINCT publisher FROM silver_sales) d
