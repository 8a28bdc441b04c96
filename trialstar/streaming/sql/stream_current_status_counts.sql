SELECT overall_status, count(*) AS n_trials, coalesce(sum(enrollment_count), 0)::BIGINT AS total_enrollment
FROM {{newest_updates}}
WHERE overall_status IS NOT NULL
GROUP BY overall_status
