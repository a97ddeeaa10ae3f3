, u AS (SELECT DISTINCT id, game_id, popularity_type, value FROM popularity_records WHERE value IS NOT NULL)
SELECT game_id, popularity_type, count(*) AS record_count, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, arg_min(value, id) AS first_value
FROM u GROUP BY game_id, popularity_type HAVING count(DISTINCT value) >= 2
