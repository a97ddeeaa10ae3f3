SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, 'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%b') AS month_name,
       strftime(full_date, '%Y-%m') AS year_month, CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
       dayofweek(full_date) IN (0, 6) AS is_weekend,
       CAST(CAST(floor(year(full_date) / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade
FROM calendar
