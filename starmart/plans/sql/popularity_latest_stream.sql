SELECT game_id, popularity_type, arg_max(value, (calculated_at, id)) AS value,
       max(calculated_at) AS calculated_at, arg_max(id, (calculated_at, id)) AS source_id
FROM popularity_records WHERE value IS NOT NULL GROUP BY game_id, popularity_type
