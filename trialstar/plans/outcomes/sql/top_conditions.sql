SELECT * RENAME (label AS condition_name), rank() OVER (ORDER BY total DESC, label) AS sort_order
FROM {{rates_by_large_condition}}
QUALIFY sort_order <= 5
