, u AS (SELECT DISTINCT id, popularity_type, value, calculated_at FROM popularity_records)
SELECT CAST(timezone('UTC', calculated_at) AS DATE) AS day, popularity_type, count(*) AS record_count, count(value) AS value_count,
       avg(value) AS avg_value, max(value) AS max_value
FROM u GROUP BY ALL
