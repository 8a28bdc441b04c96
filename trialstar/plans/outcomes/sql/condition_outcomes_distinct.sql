SELECT
    condition_name,
    NOT contains(lower(condition_name), 'healthy') AS is_medical_condition,
    count(*) AS n_entries,
    count(DISTINCT spelling) AS n_spellings,
    count(DISTINCT nct_id) AS n_trials,
    count(DISTINCT nct_id) FILTER (is_completed) AS completed,
    count(DISTINCT nct_id) FILTER (is_abandoned) AS abandoned
FROM {{condition_mentions}}
WHERE nct_id IS NOT NULL AND overall_status IS NOT NULL
GROUP BY condition_name
