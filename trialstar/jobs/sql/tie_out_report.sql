WITH trials AS (
    SELECT *, overall_status IS NOT NULL AS is_shown, if(is_completed, end_day - start_day, NULL) AS days
    FROM {{parsed_trials}}
), figures (metric, item, source_value, report_value) AS (
    SELECT 'total_trials', 'all', count(*)::DOUBLE, count(overall_status)::DOUBLE FROM trials
    UNION ALL
    SELECT 'avg_enrollment', 'all', round(mean(enrollment_count)), round(mean(enrollment_count) FILTER (is_shown))
    FROM trials
    UNION ALL SELECT 'avg_duration_days', 'all', round(mean(days)), round(mean(days) FILTER (is_shown)) FROM trials
    UNION ALL
    SELECT 'status_count', coalesce(overall_status, '(none)'), count(*), count(overall_status) FROM trials GROUP BY 2
)
SELECT *, source_value IS NOT DISTINCT FROM report_value AS is_match FROM figures
