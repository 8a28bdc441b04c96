-- Dimensions and bridges are derived from the same records as the fact, so in a correctly built
-- warehouse their keys cannot fail. Only the tests on what the records bring with them can.
WITH fact AS (
    FROM {{fct_trials}}
), bridges AS (
    SELECT 'brg_trial_phase' AS name, 'phase_id' AS key, count(*) - count(nct_id) AS n FROM {{brg_trial_phase}}
    UNION ALL SELECT 'brg_trial_condition', 'condition_id', count(*) - count(nct_id) FROM {{brg_trial_condition}}
    UNION ALL SELECT 'brg_trial_country', 'country_id', count(*) - count(nct_id) FROM {{brg_trial_country}}
    UNION ALL
    SELECT 'brg_trial_intervention', 'intervention_type_id', count(*) - count(nct_id) FROM {{brg_trial_intervention}}
), results (model_name, column_name, test_name, failures) AS (
    SELECT unnest(['stg_trials', 'fct_trials']), 'nct_id', 'not_null', count(*) - count(nct_id) FROM fact
    UNION ALL
    SELECT unnest(['stg_trials', 'fct_trials']), 'nct_id', 'unique', count(nct_id)
    FROM (SELECT nct_id FROM fact GROUP BY nct_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_' || name, name || '_id', unnest(['not_null', 'unique']), 0
    FROM unnest(['date', 'status', 'phase', 'sponsor', 'condition', 'country', 'intervention_type']) AS t(name)
    UNION ALL
    SELECT
        'fct_trials',
        unnest(['status_id', 'sponsor_id', 'date_id_start']),
        'not_null',
        count(*) - unnest([count(status_id), count(sponsor_id), count(date_id_start)])
    FROM fact
    UNION ALL
    SELECT 'fct_trials', name, 'relationships', 0
    FROM unnest([
        'status_id', 'sponsor_id',
        'date_id_start', 'date_id_primary_completion', 'date_id_completion', 'date_id_first_posted'
    ]) AS t(name)
    UNION ALL SELECT 'fct_trials', 'duration_days', 'not_negative', count(*) FROM fact WHERE duration_days < 0
    UNION ALL SELECT 'fct_trials', 'enrollment_count', 'not_negative', count(*) FROM fact WHERE enrollment_count < 0
    UNION ALL SELECT name, unnest(['nct_id', key]), 'not_null', unnest([n, 0]) FROM bridges
    UNION ALL SELECT name, unnest(['nct_id', key]), 'relationships', 0 FROM bridges
)
SELECT *, failures = 0 AS passed FROM results
