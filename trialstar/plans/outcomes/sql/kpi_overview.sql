SELECT
    count(*) AS total_trials,
    round(mean(enrollment_count)) AS avg_enrollment,
    round(mean(end_day - start_day) FILTER (is_completed)) AS avg_duration_days
FROM {{parsed_trials}}
WHERE overall_status IS NOT NULL
