WITH both_tables AS (
    FROM {{parsed_updates}} UNION ALL BY NAME FROM {{parsed_trials}}
), lists AS (
    SELECT
        update_id,
        unnest(['nct_id', 'overall_status', 'lead_sponsor_class'] || map_keys(list_values)) AS column_name,
        unnest([[nct_id], [overall_status], [lead_sponsor_class]] || map_values(list_values)) AS items
    FROM both_tables
)
SELECT column_name, item_value, count(*) AS n_updates, min(update_id) AS first_update_id
FROM (SELECT *, unnest(items) AS item_value FROM lists)
WHERE item_value <> ''
GROUP BY column_name, item_value
HAVING count(*) = count(update_id)
