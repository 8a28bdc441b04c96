WITH newest AS {{newest_updates}}
SELECT *, NULL::BIGINT AS update_id, 'kept' AS change_type
FROM raw_trials
ANTI JOIN newest USING (nct_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (extracted_at, landed_at),
    if(nct_id IN (SELECT nct_id FROM raw_trials), 'updated', 'inserted') AS change_type
FROM newest
