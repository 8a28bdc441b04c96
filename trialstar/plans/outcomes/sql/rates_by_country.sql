WITH members AS (
    SELECT *, unnest(country_entries) AS label FROM {{parsed_trials}} WHERE nct_id IS NOT NULL
)
FROM {{rates_by_label}}
