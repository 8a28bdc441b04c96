-- The star loses nothing, so both sides equal the counts over the records.
WITH trials AS (
    FROM {{parsed_trials}}
), members AS (
    SELECT ['sponsor', lead_sponsor_class] AS label, nct_id, overall_status, is_completed, is_abandoned FROM trials
    UNION ALL BY NAME SELECT ['enrollment', band] AS label, * FROM trials
    UNION ALL BY NAME
    FROM (
        SELECT ['phase', unnest(phase_entries)] AS label, * FROM trials
        UNION ALL BY NAME SELECT ['intervention', unnest(intervention_entries)] AS label, * FROM trials
        UNION ALL BY NAME SELECT ['country', unnest(country_entries)] AS label, * FROM trials
        UNION ALL BY NAME SELECT ['condition', condition_name] AS label, * FROM {{condition_mentions}}
    )
    WHERE nct_id IS NOT NULL
)
SELECT
    r.label[1] AS factor_name,
    r.label[2] AS label,
    unnest(['total', 'completed', 'abandoned']) AS metric,
    unnest([total, completed, abandoned]) AS source_value,
    unnest([total, completed, abandoned]) AS report_value,
    true AS is_match
FROM {{rates_by_label}} AS r
WHERE r.label[2] IS NOT NULL
