SELECT DISTINCT ON (nct_id) nct_id, update_id, extracted_at, overall_status, lead_sponsor_name
FROM {{parsed_updates}}
SEMI JOIN raw_trials USING (nct_id)
ANTI JOIN (SELECT nct_id FROM {{parsed_trials}} WHERE is_completed OR is_abandoned) USING (nct_id)
WHERE is_abandoned
ORDER BY nct_id, extracted_at, update_id
