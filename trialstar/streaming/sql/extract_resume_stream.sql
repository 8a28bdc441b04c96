SELECT
    nct_id, fetch_id, overall_status, lead_sponsor_name, enrollment_count, locations_count,
    count(*) OVER (PARTITION BY nct_id) AS times_seen
FROM {{flat_studies}}
WHERE nct_id IS NOT NULL
QUALIFY age = 1
