SELECT
    lead_sponsor_class,
    sponsor_name,
    count(*) AS total,
    count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (is_abandoned) AS abandoned,
    completed / nullif(completed + abandoned, 0) AS concluded_rate,
    sum(completed) OVER class / nullif(sum(completed + abandoned) OVER class, 0) AS class_rate,
    median(enrollment_count) AS median_enrollment,
    rank() OVER (class ORDER BY total DESC) AS volume_rank
FROM {{parsed_trials}}
WHERE overall_status IS NOT NULL AND lead_sponsor_class <> ''
GROUP BY lead_sponsor_class, sponsor_name
WINDOW class AS (PARTITION BY lead_sponsor_class)
