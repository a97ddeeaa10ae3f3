SELECT game_id, count(DISTINCT id) AS record_count, min(calculated_at) AS first_calculated, max(calculated_at) AS last_calculated
FROM popularity_records p WHERE NOT EXISTS (SELECT 1 FROM catalog_records c WHERE c.id = p.game_id)
GROUP BY game_id
