WITH facts AS (
    FROM {{parsed_trials}} WHERE overall_status IS NOT NULL
), members AS (
    SELECT nct_id, 'design' AS page, 'phase' AS visual, phase_label AS label
    FROM {{brg_trial_phase}} JOIN {{dim_phase}} USING (phase_id)
    UNION SELECT nct_id, 'design', 'intervention', intervention_name FROM {{brg_trial_intervention}}
    UNION SELECT nct_id, 'population', 'condition', condition_name FROM {{brg_trial_condition}}
    UNION SELECT nct_id, 'population', 'country', country_name FROM {{brg_trial_country}}
), bars AS (
    SELECT page, visual, label, facts.* FROM members JOIN facts USING (nct_id)
    UNION ALL SELECT 'overview', 'headline', '(all)', * FROM facts
    UNION ALL SELECT 'overview', 'year', year(start_day)::VARCHAR, * FROM facts
    UNION ALL SELECT 'population', 'enrollment', band, * FROM facts
    UNION ALL
    SELECT 'overview', 'status', status_label, facts.*
    FROM facts JOIN {{dim_status}} ON overall_status = status_code
    UNION ALL
    SELECT 'design', 'sponsor', sponsor_class_label, facts.*
    FROM facts JOIN {{dim_sponsor}} USING (lead_sponsor_class, sponsor_name)
)
SELECT
    page,
    visual,
    label,
    count(*) AS total_trials,
    count(*) FILTER (is_completed) AS completed_trials,
    count(*) FILTER (is_abandoned) AS abandoned_trials,
    completed_trials + abandoned_trials AS concluded_trials,
    (2000 * completed_trials + total_trials) // (2 * total_trials) / 10 AS completion_rate,
    (2000 * abandoned_trials + total_trials) // (2 * total_trials) / 10 AS abandonment_rate,
    (2000 * completed_trials + concluded_trials) // nullif(2 * concluded_trials, 0) / 10
        AS completion_rate_concluded,
    (2000 * abandoned_trials + concluded_trials) // nullif(2 * concluded_trials, 0) / 10
        AS abandonment_rate_concluded,
    (2000 * count(*) FILTER (overall_status = 'UNKNOWN') + total_trials) // (2 * total_trials) / 10
        AS unreported_rate,
    (2000 * total_trials + selected) // (2 * selected) / 10 AS share_of_trials,
    coalesce(sum(enrollment_count), 0)::BIGINT AS total_enrollment,
    round(mean(enrollment_count)) AS avg_enrollment,
    round(mean(end_day - start_day) FILTER (is_completed)) AS avg_duration_days,
    round(mean(end_day - primary_day)) AS avg_reporting_lag_days,
    (20 * sum(locations_count) + total_trials) // (2 * total_trials) / 10 AS avg_sites,
    (2000 * total_trials + sum(count(*)) OVER (PARTITION BY visual))
        // (2 * sum(count(*)) OVER (PARTITION BY visual)) / 10 AS share_of_shown
FROM (SELECT *, (SELECT count(*) FROM facts) AS selected FROM bars)
WHERE label IS NOT NULL
GROUP BY page, visual, label, selected
HAVING CASE visual
    WHEN 'condition' THEN total_trials >= least(1000, selected / 100) AND label NOT ILIKE '%healthy%'
    WHEN 'country' THEN total_trials >= least(10500, selected * 8 / 100)
    ELSE true
END
