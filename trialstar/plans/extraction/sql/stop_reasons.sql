WITH last_events AS (
    SELECT DISTINCT ON (nct_id) *
    FROM {{unpack_disposition_events}}
    WHERE overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED')
    ORDER BY nct_id, event_date DESC NULLS LAST, event_no DESC, description DESC, days_from_start DESC NULLS LAST
)
SELECT
    coalesce(description, '(none)') AS reason,
    count(*) AS n_trials,
    round(mean(days_from_start)) AS avg_days_from_start
FROM (SELECT DISTINCT nct_id FROM {{parsed_trials}} WHERE is_abandoned AND nct_id IS NOT NULL)
LEFT JOIN last_events USING (nct_id)
GROUP BY reason
