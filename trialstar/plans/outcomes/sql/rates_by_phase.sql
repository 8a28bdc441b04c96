WITH members AS (
    SELECT *, unnest(phase_entries) AS label FROM {{parsed_trials}} WHERE nct_id IS NOT NULL
)
SELECT
    'Phase ' || ['I', 'II', 'III', 'IV'][try_cast(right(label, 1) AS INT)] AS phase_label,
    * EXCLUDE (label),
    rank() OVER (ORDER BY label) AS sort_order
FROM {{rates_by_label}}
WHERE regexp_full_match(label, 'PHASE[1-4]')
