WITH members AS (
    SELECT *, condition_name AS label FROM {{condition_mentions}} WHERE nct_id IS NOT NULL
)
FROM {{rates_by_label}}
WHERE NOT contains(lower(label), 'healthy')
    AND total >= (SELECT least(1000, count(*) / 100) FROM raw_trials)
