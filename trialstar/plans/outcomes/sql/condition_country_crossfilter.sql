SELECT
    condition_name,
    country_name,
    count(DISTINCT nct_id) AS n_trials,
    count(DISTINCT nct_id) FILTER (is_completed) AS completed,
    count(DISTINCT nct_id) FILTER (is_abandoned) AS abandoned
FROM (SELECT *, unnest(country_entries) AS country_name FROM {{condition_mentions}})
WHERE nct_id IS NOT NULL AND overall_status IS NOT NULL AND country_name <> ''
GROUP BY condition_name, country_name
