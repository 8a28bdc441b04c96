WITH judged AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN nct_id IS NULL THEN 'id_null' END,
            CASE WHEN overall_status IS NULL THEN 'status_null' END,
            CASE WHEN coalesce(lead_sponsor_class, '') = '' THEN 'sponsor_missing' END,
            CASE WHEN start_day IS NULL THEN 'start_date_null' END,
            CASE WHEN end_day < start_day THEN 'duration_negative' END,
            CASE WHEN enrollment_count < 0 THEN 'enrollment_negative' END
        ) AS broken_rules
    FROM {{parsed_updates}}
)
SELECT
    update_id, nct_id, start_day AS start_date, end_day AS completion_date,
    broken_rules = '' AS accepted, broken_rules
FROM judged
