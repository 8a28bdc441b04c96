WITH sides AS (
    SELECT 'add' AS side, nct_id, list_values FROM {{parsed_updates}} WHERE age = 1
    UNION ALL SELECT 'remove', nct_id, list_values FROM {{parsed_trials}}
), lists AS (
    SELECT side, nct_id, unnest(map_keys(list_values)) AS list_name, unnest(map_values(list_values)) AS items
    FROM sides
    SEMI JOIN trial_updates USING (nct_id)
)
SELECT nct_id, list_name, item_value, min(side) AS change_type
FROM (SELECT *, unnest(items) AS item_value FROM lists)
GROUP BY nct_id, list_name, item_value
HAVING min(side) = max(side)
