SELECT * RENAME (label AS country_name), rank() OVER (ORDER BY total DESC, label) AS sort_order
FROM {{rates_by_country}}
QUALIFY sort_order <= 10
