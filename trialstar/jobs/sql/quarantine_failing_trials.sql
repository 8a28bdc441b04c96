WITH trials AS (
    SELECT *, count(nct_id) OVER (PARTITION BY nct_id) AS n_copies FROM {{parsed_trials}}
)
SELECT nct_id, 'id_repeated' AS rule_name, n_copies AS bad_value FROM trials WHERE n_copies > 1
UNION ALL SELECT nct_id, 'id_null', NULL FROM trials WHERE nct_id IS NULL
UNION ALL SELECT nct_id, 'status_null', NULL FROM trials WHERE overall_status IS NULL
UNION ALL SELECT nct_id, 'sponsor_missing', NULL FROM trials WHERE coalesce(lead_sponsor_class, '') = ''
UNION ALL SELECT nct_id, 'start_date_null', NULL FROM trials WHERE start_day IS NULL
UNION ALL SELECT nct_id, 'duration_negative', end_day - start_day FROM trials WHERE end_day < start_day
UNION ALL SELECT nct_id, 'enrollment_negative', enrollment_count FROM trials WHERE enrollment_count < 0
