WITH members AS (
    SELECT *, class_label AS label
    FROM {{parsed_trials}}
    JOIN {{sponsor_classes}} USING (lead_sponsor_class)
)
SELECT * RENAME (label AS sponsor_class_label), rank() OVER (ORDER BY total DESC, label) AS sort_order
FROM {{rates_by_label}}
