WITH members AS (
    SELECT *, unnest(intervention_entries) AS label FROM {{parsed_trials}} WHERE nct_id IS NOT NULL
)
SELECT * RENAME (label AS intervention_name), rank() OVER (ORDER BY total DESC, label) AS sort_order
FROM {{rates_by_label}}
