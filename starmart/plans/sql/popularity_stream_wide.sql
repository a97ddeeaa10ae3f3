SELECT game_id, popularity_type, arg_min(value, id) AS value, min(id) AS source_id
FROM popularity_records WHERE value IS NOT NULL GROUP BY game_id, popularity_type
